"""DuckDB reference SQL for the results that the five quality checks log in a trial run."""

from __future__ import annotations

from lapsemart.plans.cleaning_sql import RUN_TIME
from lapsemart.plans.dimensions_sql import CALENDAR


def check_results(clients: str = "dim_clients") -> str:
    """Return SQL for the five rows that one run appends to the quality log."""
    return f"""
        SELECT (SELECT coalesce(max(check_id), 0) FROM quality_log) + place AS check_id,
               check_name, {RUN_TIME} AS check_timestamp,
               if(found = 0, 'PASS', 'FAIL') AS status, found AS rows_affected,
               if(found = 0, passed, printf(failed, found)) AS description
        FROM (
            SELECT 1, 'Null incomes post-imputation', 'All client incomes populated',
                   'Found %d clients with NULL income after imputation', count(*) - count(income)
            FROM {clients}
            UNION ALL
            SELECT 2, 'Duplicate clients', 'No duplicate client_ids found',
                   'Found %d duplicate client records', count(*) FILTER (copies > 1)
            FROM (SELECT count(*) AS copies FROM {clients} GROUP BY client_id)
            UNION ALL
            SELECT 3, 'Orphaned facts - missing clients', 'All facts reference valid clients',
                   'Found %d facts with invalid client_key', count(*)
            FROM fct_lapses ANTI JOIN {clients} USING (client_key)
            UNION ALL
            SELECT 4, 'Orphaned facts - missing products', 'All facts reference valid products',
                   'Found %d facts with invalid product_key', count(*)
            FROM fct_lapses ANTI JOIN dim_products USING (product_key)
            UNION ALL
            SELECT 5, 'Invalid dates in facts', 'All fact dates are valid',
                   'Found %d facts with invalid/missing dates', count(*)
            FROM fct_lapses ANTI JOIN ({CALENDAR}) ON date_key = lapse_date_key
        ) AS checks(place, check_name, passed, failed, found)
    """


CHECK_RESULTS = check_results()
