"""DuckDB reference SQL for the output of end-to-end warehouse trial runs."""

from __future__ import annotations

from lapsemart.plans.cleaning_sql import (
    ARCHIVED_CLIENTS,
    IMPUTED_CLIENTS,
    imputed_clients_sql,
)
from lapsemart.plans.dimensions_sql import (
    COMPLETED_CALENDAR,
    UPSERTED_CLIENTS,
    UPSERTED_PRODUCTS,
    upserted_clients,
    upserted_products,
)
from lapsemart.plans.facts_sql import rebuilt_facts
from lapsemart.plans.quality_sql import check_results
from lapsemart.plans.staging_sql import CLIENT_RECORDS, PRODUCT_RECORDS
from lapsemart.plans.views_sql import analytical_lapses


def in_landing_order(records_sql: str) -> str:
    """Return SQL for a file feed's staged rows, numbered from oldest to newest in ``seq``."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY landed_at, file_id, line_no) AS seq
        FROM ({records_sql}) WHERE reason IS NULL
    )"""


def _view_after_run(clients_sql: str, products_sql: str) -> str:
    return f"""
        WITH clients AS ({imputed_clients_sql(f"({clients_sql})")}),
             products AS ({products_sql}),
             facts AS ({rebuilt_facts("clients", "products")})
        {analytical_lapses("facts", "clients", "products")}
    """


_CLIENTS_FROM_FILES = upserted_clients(in_landing_order(CLIENT_RECORDS))

VIEW_AFTER_FIRST_LOAD = _view_after_run(
    upserted_clients(stored="(FROM dim_clients WHERE false)"),
    upserted_products(stored="(FROM dim_products WHERE false)"),
)

VIEW_AFTER_RUN_FROM_FILES = _view_after_run(
    _CLIENTS_FROM_FILES, upserted_products(in_landing_order(PRODUCT_RECORDS))
)

CLIENTS_REFRESHED_FROM_FILES = imputed_clients_sql(f"({_CLIENTS_FROM_FILES})")

CHECKS_AFTER_CLEANING = f"""
    SELECT check_name, status, rows_affected, description, check_timestamp
    FROM ({check_results(f"({IMPUTED_CLIENTS})")})
"""

CONTROL_TOTALS_AFTER_RUN = f"""
    SELECT table_name, row_count, row_count AS distinct_keys, amount::DECIMAL(24, 2) AS amount_total
    FROM (
        SELECT 'dim_clients', count(*), sum(income)
        FROM ({imputed_clients_sql(f"({UPSERTED_CLIENTS})")})
        UNION ALL SELECT 'dim_date', count(*), NULL FROM ({COMPLETED_CALENDAR})
        UNION ALL SELECT 'dim_products', count(*), NULL FROM ({UPSERTED_PRODUCTS})
        UNION ALL SELECT 'client_audit', count(*), sum(income) FROM ({ARCHIVED_CLIENTS})
        UNION ALL SELECT 'fct_lapses', count(*), sum(premium_amount) FROM raw_lapses
        UNION ALL SELECT 'quality_log', count(*) + 5, NULL FROM quality_log
    ) AS totals(table_name, row_count, amount)
"""
