"""DuckDB SQL equivalents of the fact jobs in a trial run."""

from __future__ import annotations

from lapsemart.plans.cleaning_sql import RUN_TIME

IN_CALENDAR = "coalesce(year(lapse_date) BETWEEN 2024 AND 2026, false)"

PREMIUM_TOTAL = "coalesce(sum(premium_amount), 0)::DECIMAL(24, 2)"

_FACT_VALUE_COLUMNS = f"""
    policy_id, client_key, product_key, lapse_date_key, premium_amount, lapse_status,
    {RUN_TIME} AS loaded_at
"""


def keyed_lapses(
    lapses: str = "raw_lapses",
    clients: str = "dim_clients",
    products: str = "dim_products",
) -> str:
    """Return SQL for the source rows with their three dimension keys."""
    return f"""
        SELECT l.*, client_key, product_key,
               strftime(lapse_date, '%Y%m%d')::BIGINT AS lapse_date_key
        FROM {lapses} AS l
        LEFT JOIN {clients} AS c ON c.client_id = l.client_id
        LEFT JOIN {products} AS p ON p.product_code = upper(trim(l.product_code, ' '))
    """


def rebuilt_facts(clients: str = "dim_clients", products: str = "dim_products") -> str:
    """Return SQL for the rebuilt fact table. Ids are null, as DuckDB lacks the required hash."""
    return f"""
        SELECT NULL::BIGINT AS lapse_id, {_FACT_VALUE_COLUMNS}
        FROM ({keyed_lapses("raw_lapses", clients, products)})
    """


def merged_facts(target: str = "fct_lapses", *sources: str) -> str:
    """Return SQL for the fact table after merging ``keyed_lapses(*sources)``. New ids are null."""
    return f"""
        WITH winners AS (
            SELECT {_FACT_VALUE_COLUMNS} FROM ({keyed_lapses(*sources)})
            WHERE policy_id IS NOT NULL AND lapse_date IS NOT NULL
            QUALIFY 1 = row_number() OVER (
                PARTITION BY policy_id, lapse_date
                ORDER BY received_at DESC, premium_amount DESC NULLS LAST,
                         lapse_status DESC NULLS LAST, client_id DESC NULLS LAST,
                         product_code DESC NULLS LAST)
        )
        SELECT * FROM {target} ANTI JOIN winners USING (policy_id, lapse_date_key)
        UNION ALL
        SELECT lapse_id, winners.* FROM winners LEFT JOIN {target} USING (policy_id, lapse_date_key)
    """


REBUILT_FACTS = rebuilt_facts()

MERGED_FACTS = merged_facts()

LATE_LAPSE_MONTHS = f"""
    SELECT date_trunc('month', lapse_date)::DATE AS lapse_month,
           count(*) FILTER (received_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS rows_before,
           count(*) - rows_before AS rows_added,
           rows_added > 0 AS touched,
           {PREMIUM_TOTAL} AS premium_total
    FROM raw_lapses
    WHERE {IN_CALENDAR}
    GROUP BY lapse_month
"""
