"""DuckDB reference queries for the final output tables of the lapse streams."""

from lapsemart.plans.facts_sql import IN_CALENDAR, PREMIUM_TOTAL, keyed_lapses
from lapsemart.reports.integrity_sql import RECEIVED_DATE

INGESTED_LAPSES = keyed_lapses(
    "(SELECT DISTINCT * EXCLUDE (received_at) FROM raw_lapses)"
)

DAILY_TOTALS = f"""
    SELECT lapse_date, tier, count(*) AS lapse_count, {PREMIUM_TOTAL} AS premium_total,
           count(*) FILTER ({RECEIVED_DATE} - lapse_date > 7) AS late_count
    FROM raw_lapses AS l JOIN dim_products AS p ON p.product_code = upper(trim(l.product_code, ' '))
    WHERE {IN_CALENDAR}
    GROUP BY ALL
"""

ARRIVAL_CHECKS = f"""
    SELECT received_date, check_name, if(bool_or(failed), 'FAIL', 'PASS') AS status,
           count(*) FILTER (failed) AS rows_affected, count(*) AS rows_checked
    FROM (
        SELECT {RECEIVED_DATE} AS received_date,
               unnest(['Orphaned facts - missing clients', 'Orphaned facts - missing products',
                       'Invalid dates in facts']) AS check_name,
               unnest([client_key IS NULL, product_key IS NULL, NOT {IN_CALENDAR}]) AS failed
        FROM ({keyed_lapses()})
    )
    GROUP BY received_date, check_name
"""

POLICY_STATES = f"""
    SELECT policy_id, upper(trim(lapse_status, ' ')) AS current_status, lapse_date AS status_date,
           client_id, premium_amount,
           min(lapse_date) OVER (PARTITION BY policy_id) AS first_date,
           count(*) OVER (PARTITION BY policy_id) AS row_count
    FROM raw_lapses
    WHERE trim(policy_id, ' ') <> '' AND current_status <> '' AND {IN_CALENDAR}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY policy_id
        ORDER BY lapse_date DESC, received_at DESC, current_status DESC,
                 premium_amount DESC NULLS LAST, client_id DESC NULLS LAST)
"""
