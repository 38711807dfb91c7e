"""DuckDB SQL equivalents of the lapse reports."""

from lapsemart.plans.cleaning_sql import OBSERVED_INCOME, money_median_sql
from lapsemart.plans.dimensions_sql import CALENDAR
from lapsemart.plans.facts_sql import PREMIUM_TOTAL
from lapsemart.plans.views_sql import joined_facts

MONTHLY_MART = f"""
    SELECT year, month_number, province, tier, count(*) AS lapse_count,
           count(DISTINCT client_key) AS client_count, count(DISTINCT policy_id) AS policy_count,
           {PREMIUM_TOTAL} AS premium_total, count(*) FILTER (is_weekend) AS weekend_count,
           count(*) FILTER (NOT is_active) AS inactive_count,
           count(*) - count({OBSERVED_INCOME}) AS unknown_income_count
    FROM ({joined_facts()})
    GROUP BY ALL
"""

SUBTOTALS = f"""
    SELECT grouping(year, province, tier)::INTEGER AS total_level, year, province, tier,
           count(*) AS lapse_count, count(DISTINCT client_key) AS client_count,
           {PREMIUM_TOTAL} AS premium_total
    FROM ({joined_facts()})
    GROUP BY CUBE (year, province, tier)
    HAVING count(*) > 0
"""

PRODUCT_SHARES = f"""
    SELECT product_key, product_code, tier, is_active, count(lapse_id) AS lapse_count,
           {PREMIUM_TOTAL} AS premium_total, {money_median_sql("premium_amount")} AS median_premium,
           lapse_count / nullif(sum(lapse_count) OVER (PARTITION BY tier), 0) AS tier_share,
           rank() OVER (PARTITION BY tier ORDER BY lapse_count DESC) AS tier_rank
    FROM dim_products
    LEFT JOIN (SELECT product_key, lapse_id, premium_amount FROM ({joined_facts()}))
        USING (product_key)
    GROUP BY product_key, product_code, tier, is_active
"""

DAILY_TREND = f"""
    WITH lapses AS ({joined_facts()}),
    grid AS (
        SELECT full_date, is_weekend,
               unnest((SELECT list(DISTINCT province) FROM lapses)) AS province
        FROM ({CALENDAR})
    ),
    daily AS (
        SELECT grid.province, grid.full_date, grid.is_weekend,
               count(lapse_id) AS lapse_count, {PREMIUM_TOTAL} AS premium_total
        FROM grid LEFT JOIN lapses
            ON lapses.full_date = grid.full_date
           AND lapses.province IS NOT DISTINCT FROM grid.province
        GROUP BY ALL
    )
    SELECT *,
           avg(lapse_count) OVER (PARTITION BY province ORDER BY full_date ROWS 27 PRECEDING)
               AS avg_count_28d,
           (sum(premium_total) OVER (PARTITION BY province, year(full_date) ORDER BY full_date))
               ::DECIMAL(24, 2) AS premium_ytd
    FROM daily
"""

YEAR_OVER_YEAR = f"""
    WITH monthly AS (
        SELECT product_code, year, month_number, count(*) AS lapses, {PREMIUM_TOTAL} AS premium
        FROM ({joined_facts()})
        GROUP BY ALL
    )
    SELECT product_code, year::SMALLINT AS year, month_number,
           coalesce(later.lapses, 0) AS lapse_count, coalesce(later.premium, 0) AS premium_total,
           coalesce(earlier.lapses, 0) AS prior_count,
           coalesce(earlier.premium, 0) AS prior_premium,
           (lapse_count - prior_count) / earlier.lapses AS count_growth
    FROM monthly AS later
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM monthly) AS earlier
        USING (product_code, year, month_number)
    WHERE year IN (2025, 2026)
"""
