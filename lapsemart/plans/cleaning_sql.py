"""DuckDB reference queries for the output of the cleaning jobs in a trial run."""

from __future__ import annotations

from lapsemart.plans.dimensions_sql import PARSED_INCOME, accepted_clients

RUN_TIME = "TIMESTAMPTZ '2027-01-05 00:00:00+00'"

OBSERVED_INCOME = "CASE WHEN income_imputed IS NOT TRUE THEN income END"


def money_median_sql(amount_expr: str, over_clause: str = "") -> str:
    """Return SQL for the exact median amount, computed in integer cents so midpoints are exact."""
    return f"(round(median((({amount_expr}) * 100)::BIGINT) {over_clause})::BIGINT * 0.01)::DECIMAL(14, 2)"


def imputed_clients_sql(clients_table: str = "dim_clients") -> str:
    """Return SQL for the client dimension with unknown incomes imputed."""
    return f"""
        SELECT client_key, client_id, name,
               CASE WHEN known IS NOT NULL THEN known
                    WHEN province IS NOT NULL AND count(known) OVER neighbours >= 30
                    THEN {money_median_sql("known", "OVER neighbours")}
                    ELSE {money_median_sql("known", "OVER ()")} END AS income,
               province,
               CASE WHEN known IS NULL THEN true ELSE income_imputed END AS income_imputed
        FROM (SELECT *, {OBSERVED_INCOME} AS known FROM {clients_table})
        WINDOW neighbours AS (PARTITION BY province)
    """


ARCHIVED_CLIENTS = f"""
    SELECT * FROM client_audit
    UNION ALL
    SELECT (SELECT coalesce(max(audit_id), 0) FROM client_audit) + row_number() OVER (ORDER BY seq),
           client_id, name, income, province,
           'ARCHIVED', 'Duplicate - kept more recent record', {RUN_TIME}
    FROM (
        SELECT * FROM ({accepted_clients()}) QUALIFY seq < max(seq) OVER (PARTITION BY client_id)
    )
"""

IMPUTED_CLIENTS = imputed_clients_sql()

PARSED_INCOMES = f"""
    SELECT seq, income AS income_text, {PARSED_INCOME} AS income,
           CASE WHEN coalesce(trim(income, ' '), '') = '' THEN 'BLANK'
                WHEN {PARSED_INCOME} IS NULL THEN 'INVALID'
                ELSE 'OK' END AS outcome
    FROM stg_clients
"""

NORMALIZED_PRODUCTS = """
    SELECT seq, upper(trim(product_code, ' ')) AS product_code,
           trim(product_name, ' ') AS product_name, trim(tier, ' ') AS tier,
           upper(trim(status, ' ')) AS status,
           coalesce(lower(trim(status, ' ')) = 'active', false) AS is_active
    FROM stg_products
"""

DEDUPLICATED_CLIENTS = """
    SELECT client_id, seq, name, income, province, batch_date,
           count(*) OVER client - 1 AS rows_removed
    FROM stg_clients
    WHERE trim(client_id, ' ') <> ''
    WINDOW client AS (PARTITION BY client_id)
    QUALIFY seq = max(seq) OVER client
"""
