"""DuckDB SQL equivalents of the data integrity reports."""

from lapsemart.plans.dimensions_sql import CALENDAR
from lapsemart.plans.facts_sql import IN_CALENDAR, PREMIUM_TOTAL, keyed_lapses

RECEIVED_DATE = "make_timestamp(epoch_us(received_at))::DATE"

ORPHAN_FACTS = f"""
    SELECT * FROM (
        SELECT lapse_id, policy_id, client_key, product_key, lapse_date_key, premium_amount,
               (client_key IN (SELECT client_key FROM dim_clients)) IS NOT TRUE AS missing_client,
               (product_key IN (SELECT product_key FROM dim_products)) IS NOT TRUE
                   AS missing_product,
               (lapse_date_key IN (SELECT date_key FROM ({CALENDAR}))) IS NOT TRUE AS invalid_date
        FROM fct_lapses
    )
    WHERE missing_client OR missing_product OR invalid_date
"""

SOURCE_RECONCILIATION = f"""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY lapse_month) AS row_share
    FROM (
        SELECT date_trunc('month', lapse_date)::DATE AS lapse_month,
               CASE WHEN NOT {IN_CALENDAR} THEN 'INVALID_DATE'
                    WHEN client_key IS NULL THEN 'NO_CLIENT'
                    WHEN product_key IS NULL THEN 'NO_PRODUCT'
                    ELSE 'IN_VIEW' END AS outcome,
               count(*) AS row_count, {PREMIUM_TOTAL} AS premium_total
        FROM ({keyed_lapses()})
        GROUP BY ALL
    )
"""

ARRIVAL_DELAYS = f"""
    SELECT date_trunc('month', lapse_date)::DATE AS lapse_month, count(*) AS row_count,
           count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 7) AS late_count,
           median(delay) AS median_delay,
           list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
    FROM (SELECT lapse_date, ({RECEIVED_DATE} - lapse_date)::INTEGER AS delay FROM raw_lapses)
    WHERE {IN_CALENDAR}
    GROUP BY lapse_month
"""

QUALITY_INCIDENTS = """
    SELECT check_name, arg_min(check_id, place) AS first_check_id,
           min(check_timestamp) AS started_at, max(check_timestamp) AS last_failed_at,
           count(*) AS failed_runs, max(rows_affected) AS peak_rows_affected,
           arg_max_null(next_run, place) AS recovered_at
    FROM (
        SELECT *, row_number() OVER runs AS place, lead(check_timestamp) OVER runs AS next_run,
               place - row_number() OVER (
                   PARTITION BY check_name, status ORDER BY check_timestamp, check_id) AS streak
        FROM quality_log
        WINDOW runs AS (PARTITION BY check_name ORDER BY check_timestamp, check_id)
    )
    WHERE status = 'FAIL'
    GROUP BY check_name, streak
"""
