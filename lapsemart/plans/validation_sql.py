"""DuckDB reference SQL for the output of source lapse validation and quarantine retries."""

from __future__ import annotations

from lapsemart.plans.dimensions_sql import UPSERTED_CLIENTS, UPSERTED_PRODUCTS
from lapsemart.plans.facts_sql import IN_CALENDAR


def _rejection_reasons(
    clients: str = "dim_clients", products: str = "dim_products"
) -> str:
    return f"""
        list_filter([
            CASE WHEN coalesce(trim(policy_id, ' '), '') = '' THEN 'MISSING_POLICY' END,
            CASE WHEN (client_id IN (SELECT client_id FROM {clients})) IS NOT TRUE
                 THEN 'UNKNOWN_CLIENT' END,
            CASE WHEN (upper(trim(product_code, ' ')) IN (SELECT product_code FROM {products}))
                      IS NOT TRUE
                 THEN 'UNKNOWN_PRODUCT' END,
            CASE WHEN NOT {IN_CALENDAR} THEN 'INVALID_DATE' END,
            CASE WHEN premium_amount IS NULL THEN 'MISSING_PREMIUM' END
        ], lambda reason: reason IS NOT NULL)
    """


INVALID_LAPSES = f"FROM (SELECT *, {_rejection_reasons()} AS reasons FROM raw_lapses) WHERE len(reasons) > 0"

RETRIED_LAPSES = f"""
    WITH clients AS ({UPSERTED_CLIENTS}), products AS ({UPSERTED_PRODUCTS})
    SELECT *, len(reasons_after) = 0 AS released
    FROM (
        SELECT * RENAME (reasons AS reasons_before),
               {_rejection_reasons("clients", "products")} AS reasons_after
        FROM ({INVALID_LAPSES})
    )
"""
