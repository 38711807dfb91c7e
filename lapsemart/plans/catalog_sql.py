"""DuckDB reference query for catalog view metrics before and after a trial load."""

from __future__ import annotations

from lapsemart.plans.cleaning_sql import IMPUTED_CLIENTS
from lapsemart.plans.facts_sql import MERGED_FACTS, PREMIUM_TOTAL
from lapsemart.plans.quality_sql import CHECK_RESULTS
from lapsemart.plans.views_sql import ANALYTICAL_LAPSES, LATEST_CHECKS

_VIEW_METRICS_SQL = f"""
    SELECT 'vw_analytical_lapses' AS view_name, count(*) AS row_count,
           {PREMIUM_TOTAL} AS amount_total, count(*) FILTER (income_imputed) AS flagged_count,
           max(loaded_at) AS latest_at
    FROM ({ANALYTICAL_LAPSES})
    UNION ALL
    SELECT 'vw_quality_summary', count(*), coalesce(sum(rows_affected), 0)::DECIMAL(24, 2),
           count(*) FILTER (status = 'FAIL'), max(check_timestamp)
    FROM ({LATEST_CHECKS})
"""

VIEWS_BEFORE_AND_AFTER_LOAD = f"""
    WITH filled AS MATERIALIZED ({IMPUTED_CLIENTS}), merged AS MATERIALIZED ({MERGED_FACTS})
    SELECT 'BEFORE' AS phase, * FROM ({_VIEW_METRICS_SQL})
    UNION ALL
    SELECT 'AFTER', * FROM (
        WITH dim_clients AS (FROM filled), fct_lapses AS (FROM merged),
             logged AS (FROM quality_log UNION ALL BY NAME FROM ({CHECK_RESULTS}))
        FROM (WITH quality_log AS (FROM logged) {_VIEW_METRICS_SQL})
    )
"""
