"""DuckDB SQL equivalents of the pre-load reports."""

from __future__ import annotations

from lapsemart.plans.dimensions_sql import (
    accepted_clients,
    latest_clients,
    latest_products,
)
from lapsemart.plans.facts_sql import IN_CALENDAR, PREMIUM_TOTAL

STAGING_CHECKS = f"""
    SELECT check_name, if(rows_affected = 0, 'PASS', 'FAIL') AS status, rows_affected, rows_checked
    FROM (
        SELECT 'blank_income', count(*) FILTER (coalesce(trim(income, ' '), '') = ''), count(*)
        FROM stg_clients
        UNION ALL
        SELECT 'duplicate_clients',
               count(*) FILTER (copy = 2 AND trim(client_id, ' ') <> ''), count(*)
        FROM (SELECT client_id, row_number() OVER (PARTITION BY client_id) AS copy FROM stg_clients)
        UNION ALL
        SELECT 'unknown_client', count(*) - count(*) FILTER (
                   trim(client_id, ' ') <> '' AND client_id IN (
                       SELECT client_id FROM dim_clients UNION SELECT client_id FROM stg_clients)),
               count(*)
        FROM raw_lapses
        UNION ALL
        SELECT 'unknown_product', count(*) - count(*) FILTER (
                   nullif(upper(trim(product_code, ' ')), '') IN (
                       SELECT product_code FROM dim_products
                       UNION SELECT upper(trim(product_code, ' ')) FROM stg_products)),
               count(*)
        FROM raw_lapses
        UNION ALL
        SELECT 'invalid_date', count(*) FILTER (NOT {IN_CALENDAR}), count(*) FROM raw_lapses
    ) AS checks(check_name, rows_affected, rows_checked)
"""


def _column_profile_queries(table: str, *columns: str) -> list[str]:
    return [f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER (regexp_full_match({column}, ' *')) AS blank_count,
               count(*) FILTER (trim({column}, ' ') <> '' AND regexp_matches({column}, '^ | $'))
                   AS padded_count,
               count(DISTINCT {column}) AS distinct_count,
               count(DISTINCT upper(trim({column}, ' '))) AS normalized_distinct_count,
               max(length({column}))::INTEGER AS max_length
        FROM {table}
        """ for column in columns]


COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_queries("stg_clients", "client_id", "name", "income", "province")
    + _column_profile_queries(
        "stg_products", "product_code", "product_name", "tier", "status"
    )
    + _column_profile_queries(
        "raw_lapses", "client_id", "product_code", "policy_id", "lapse_status"
    )
)

CLIENT_CHANGES = f"""
    SELECT * FROM (
        SELECT client_id, unnest(['name', 'income', 'province']) AS field_name,
               unnest([stored.name, stored.income::VARCHAR, stored.province]) AS old_value,
               unnest([winner.name, winner.income::VARCHAR, winner.province]) AS new_value,
               seq
        FROM dim_clients AS stored JOIN ({latest_clients()}) AS winner USING (client_id)
    )
    WHERE old_value IS DISTINCT FROM new_value
"""

PRODUCT_CHANGES = f"""
    SELECT * FROM (
        SELECT product_code, unnest(['product_name', 'tier', 'is_active']) AS field_name,
               unnest([stored.product_name, stored.tier, stored.is_active::VARCHAR]) AS old_value,
               unnest([winner.product_name, winner.tier, winner.is_active::VARCHAR]) AS new_value,
               seq,
               (SELECT count(*) FROM fct_lapses WHERE product_key = stored.product_key)
                   AS lapse_count
        FROM dim_products AS stored JOIN ({latest_products()}) AS winner USING (product_code)
    )
    WHERE old_value IS DISTINCT FROM new_value
"""

CLIENTS_NOT_STAGED = """
    SELECT client_key, client_id, name, province, count(lapse_id) AS lapse_count
    FROM dim_clients
    ANTI JOIN stg_clients USING (client_id)
    LEFT JOIN fct_lapses USING (client_key)
    GROUP BY ALL
"""

LATE_CLIENTS = f"""
    SELECT client_id, count(*) AS lapse_count, {PREMIUM_TOTAL} AS premium_total,
           min(received_at) AS first_received_at, first_batch_date,
           CASE WHEN first_batch_date IS NOT NULL THEN 'STAGED'
                WHEN client_id IN (SELECT client_id FROM stg_clients) THEN 'REJECTED'
                ELSE 'UNKNOWN' END AS outlook
    FROM raw_lapses
    ANTI JOIN dim_clients USING (client_id)
    LEFT JOIN (
        SELECT client_id, min(batch_date) AS first_batch_date
        FROM ({accepted_clients()}) GROUP BY ALL
    ) USING (client_id)
    WHERE trim(client_id, ' ') <> ''
    GROUP BY client_id, first_batch_date
"""
