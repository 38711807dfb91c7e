"""DuckDB SQL equivalents of the dimension loads."""

from __future__ import annotations

PARSED_INCOME = r"""
    CASE WHEN regexp_full_match(trim(income, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(income, ' ') AS DECIMAL(14, 2)) END
"""

CALENDAR = """
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS full_date,
           year(day)::SMALLINT AS year, month(day)::SMALLINT AS month_number,
           rpad(monthname(day), 9, ' ') AS month_name, isodow(day) > 5 AS is_weekend
    FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS days(day)
"""


def accepted_clients(staged: str = "stg_clients") -> str:
    """Return SQL for the valid staged client rows, with income cast to decimal."""
    return f"""
        SELECT * REPLACE ({PARSED_INCOME} AS income) FROM {staged}
        WHERE trim(client_id, ' ') <> ''
          AND (coalesce(trim(income, ' '), '') = '' OR {PARSED_INCOME} IS NOT NULL)
    """


def latest_clients(staged: str = "stg_clients") -> str:
    """Return SQL for the latest valid row per client, by ``seq``."""
    return f"""
        SELECT * FROM ({accepted_clients(staged)})
        QUALIFY seq = max(seq) OVER (PARTITION BY client_id)
    """


def latest_products(staged: str = "stg_products") -> str:
    """Return SQL for the latest normalised row per product code, by ``seq``."""
    return f"""
        SELECT * REPLACE (upper(trim(product_code, ' ')) AS product_code,
                          trim(product_name, ' ') AS product_name, trim(tier, ' ') AS tier),
               coalesce(lower(trim(status, ' ')) = 'active', false) AS is_active
        FROM {staged}
        WHERE trim(product_code, ' ') <> ''
        QUALIFY seq = max(seq) OVER (PARTITION BY upper(trim(product_code, ' ')))
    """


def _upsert_query(
    latest_sql: str,
    stored: str,
    surrogate_key: str,
    natural_key: str,
    values: str,
    facts: str | None,
) -> str:
    used_keys = (
        f"(SELECT {surrogate_key} FROM {stored} UNION ALL SELECT {surrogate_key} FROM {facts})"
        if facts
        else stored
    )
    return f"""
        WITH winners AS ({latest_sql})
        SELECT * FROM {stored} ANTI JOIN winners USING ({natural_key})
        UNION ALL
        SELECT coalesce({surrogate_key}, (SELECT coalesce(max({surrogate_key}), 0) FROM {used_keys})
                   + row_number() OVER (PARTITION BY {surrogate_key} IS NULL ORDER BY {natural_key})),
               {natural_key}, {values}
        FROM winners LEFT JOIN (SELECT {surrogate_key}, {natural_key} FROM {stored}) USING ({natural_key})
    """


def upserted_clients(
    staged: str = "stg_clients", stored: str = "dim_clients", facts: str | None = None
) -> str:
    """Return SQL for the upserted client dimension. New keys also exceed those in ``facts``."""
    values = "name, income, province, false"
    return _upsert_query(
        latest_clients(staged), stored, "client_key", "client_id", values, facts
    )


def upserted_products(
    staged: str = "stg_products", stored: str = "dim_products", facts: str | None = None
) -> str:
    """Return SQL for the upserted product dimension. New keys also exceed those in ``facts``."""
    values = "product_name, tier, is_active"
    return _upsert_query(
        latest_products(staged), stored, "product_key", "product_code", values, facts
    )


def _load_stats_query(
    dimension: str, staged: str, accepted_sql: str, latest_sql: str, natural_key: str
) -> str:
    return f"""
        SELECT '{dimension}', stored, offered, offered - accepted, accepted - winners,
               inserted, overwritten, stored + inserted
        FROM (
            SELECT (SELECT count(*) FROM {dimension}) AS stored,
                   (SELECT count(*) FROM {staged}) AS offered,
                   (SELECT count(*) FROM ({accepted_sql})) AS accepted,
                   (SELECT count(*) FROM {dimension} SEMI JOIN ({latest_sql}) USING ({natural_key}))
                       AS overwritten,
                   count(*) AS winners,
                   count(*) FILTER ({natural_key} NOT IN (SELECT {natural_key} FROM {dimension}))
                       AS inserted
            FROM ({latest_sql})
        )
    """


_PRODUCTS_WITH_CODE = "SELECT * FROM stg_products WHERE trim(product_code, ' ') <> ''"

COMPLETED_CALENDAR = f"""
    SELECT * FROM dim_date
    UNION ALL
    SELECT * FROM ({CALENDAR}) ANTI JOIN dim_date USING (date_key)
"""

UPSERTED_CLIENTS = upserted_clients()

UPSERTED_PRODUCTS = upserted_products()

DIMENSION_LOAD_STATS = f"""
    SELECT 'dim_date' AS dimension, (SELECT count(*) FROM dim_date) AS rows_before,
           1096 AS rows_offered, 0 AS rows_rejected, 0 AS rows_superseded,
           count(*) - (SELECT count(*) FROM dim_date) AS rows_inserted, 0 AS rows_overwritten,
           count(*) AS rows_after
    FROM ({COMPLETED_CALENDAR})
    UNION ALL
    {_load_stats_query("dim_clients", "stg_clients", accepted_clients(), latest_clients(), "client_id")}
    UNION ALL
    {_load_stats_query("dim_products", "stg_products", _PRODUCTS_WITH_CODE, latest_products(), "product_code")}
"""

CLIENT_KEYS = """
    SELECT client_id, client_key, false AS is_new FROM dim_clients
    UNION ALL
    SELECT client_id,
           (SELECT coalesce(max(client_key), 0) FROM dim_clients)
               + row_number() OVER (ORDER BY client_id),
           true
    FROM (
        SELECT client_id FROM stg_clients WHERE trim(client_id, ' ') <> ''
        EXCEPT
        SELECT client_id FROM dim_clients
    )
"""
