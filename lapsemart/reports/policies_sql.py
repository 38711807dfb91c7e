"""DuckDB SQL equivalents of the policy reports."""

from lapsemart.plans.dimensions_sql import CALENDAR

STATUS_TRANSITIONS = f"""
    WITH changes AS (
        SELECT policy_id, full_date, lapse_id, upper(trim(lapse_status, ' ')) AS status
        FROM fct_lapses JOIN ({CALENDAR}) ON date_key = lapse_date_key
        WHERE policy_id IS NOT NULL AND status <> ''
        QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY policy_id ORDER BY full_date, lapse_id)
    ),
    transitions AS (
        SELECT status AS from_status, lead(status) OVER policy AS to_status,
               lead(full_date) OVER policy - full_date AS days
        FROM changes
        WINDOW policy AS (PARTITION BY policy_id ORDER BY full_date, lapse_id)
    )
    SELECT from_status, to_status, count(*) AS transition_count,
           count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(days) AS mean_days
    FROM transitions
    GROUP BY from_status, to_status
"""

MONTH_END_BALANCES = f"""
    WITH events AS (
        SELECT policy_id, full_date, lapse_id, premium_amount,
               upper(trim(lapse_status, ' ')) AS lapse_status
        FROM fct_lapses JOIN ({CALENDAR}) ON date_key = lapse_date_key
        WHERE policy_id IS NOT NULL AND trim(lapse_status, ' ') <> ''
    ), ends AS (
        SELECT DISTINCT last_day(full_date) AS month_end FROM ({CALENDAR})
    ), closing AS (
        SELECT month_end, lapse_status, policy_id, premium_amount, true AS is_in
        FROM ends JOIN events ON full_date <= month_end
        QUALIFY 1 = row_number() OVER (
            PARTITION BY month_end, policy_id ORDER BY full_date DESC, lapse_id DESC)
    ), opening AS (
        SELECT last_day(month_end + 1) AS month_end, lapse_status, policy_id, true AS was_in
        FROM closing
    )
    SELECT month_end, lapse_status,
           count(was_in) AS opening_count,
           count(is_in) FILTER (was_in IS NULL) AS entered_count,
           count(was_in) FILTER (is_in IS NULL) AS left_count,
           count(is_in) AS closing_count,
           coalesce(sum(premium_amount), 0)::DECIMAL(24, 2) AS closing_premium
    FROM (FROM ends, (SELECT DISTINCT lapse_status FROM events))
    LEFT JOIN (FROM closing FULL JOIN opening USING (month_end, lapse_status, policy_id))
        USING (month_end, lapse_status)
    GROUP BY month_end, lapse_status
"""
