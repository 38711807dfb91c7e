"""DuckDB reference SQL for the analytical and quality summary views."""

from __future__ import annotations

from lapsemart.plans.dimensions_sql import CALENDAR


def joined_facts(
    facts: str = "fct_lapses",
    clients: str = "dim_clients",
    products: str = "dim_products",
) -> str:
    """Return SQL that inner joins the facts to the three dimensions, keeping all columns."""
    return f"""
        SELECT *, name AS client_name
        FROM {facts}
        JOIN {clients} USING (client_key)
        JOIN {products} USING (product_key)
        JOIN ({CALENDAR}) ON date_key = lapse_date_key
    """


def analytical_lapses(*tables: str) -> str:
    """Return SQL that selects the analytical view's columns from ``joined_facts``."""
    return f"""
        SELECT lapse_id, policy_id, premium_amount, lapse_status, loaded_at,
               full_date, year, month_number, month_name, is_weekend,
               client_id, client_name, income, province, income_imputed,
               product_code, product_name, tier, is_active
        FROM ({joined_facts(*tables)})
    """


ANALYTICAL_LAPSES = analytical_lapses()

LATEST_CHECKS = """
    SELECT check_name, status, rows_affected, description, check_timestamp
    FROM quality_log
    QUALIFY row_number() OVER (ORDER BY check_timestamp DESC, check_id DESC) <= 5
"""
