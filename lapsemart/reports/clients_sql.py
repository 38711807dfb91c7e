"""DuckDB SQL equivalents of the client reports."""

from lapsemart.plans.cleaning_sql import IMPUTED_CLIENTS
from lapsemart.plans.dimensions_sql import CALENDAR
from lapsemart.plans.facts_sql import PREMIUM_TOTAL
from lapsemart.plans.views_sql import joined_facts

TOP_CLIENTS = f"""
    SELECT year, province,
           row_number() OVER (
               PARTITION BY year, province ORDER BY {PREMIUM_TOTAL} DESC, client_key
           )::INTEGER AS premium_rank,
           client_key, client_id, client_name,
           count(*) AS lapse_count, {PREMIUM_TOTAL} AS premium_total
    FROM ({joined_facts()})
    GROUP BY year, province, client_key, client_id, client_name
    QUALIFY premium_rank <= 10
"""

INCOME_BAND_RATES = f"""
    SELECT CASE WHEN income IS NOT NULL
                THEN least(greatest(floor(income)::BIGINT // 10000, 0), 20) * 10000
           END::INTEGER AS band_start,
           income_imputed IS TRUE AS income_imputed,
           count(DISTINCT client_key) AS client_count,
           count(DISTINCT client_key) FILTER (lapse_id IS NOT NULL) AS lapsed_clients,
           count(lapse_id) AS lapse_count, {PREMIUM_TOTAL} AS premium_total,
           lapsed_clients / client_count AS lapse_rate
    FROM ({IMPUTED_CLIENTS})
    LEFT JOIN (SELECT client_key, lapse_id, premium_amount FROM ({joined_facts()})) USING (client_key)
    GROUP BY 1, 2
"""

LAPSE_HISTORY = f"""
    SELECT lapse_id, client_id, full_date, row_number() OVER history AS lapse_number,
           (full_date - lag(full_date) OVER history)::INTEGER AS days_since_previous,
           coalesce(sum(premium_amount) OVER history, 0)::DECIMAL(24, 2) AS premium_to_date
    FROM ({joined_facts()})
    WINDOW history AS (PARTITION BY client_key ORDER BY full_date, lapse_id)
"""

REPEAT_COHORTS = f"""
    WITH active AS (
        SELECT client_key, date_trunc('month', full_date)::DATE AS lapse_month,
               min(lapse_month) OVER (PARTITION BY client_key) AS cohort_month,
               date_diff('month', cohort_month, lapse_month) AS months_since
        FROM ({joined_facts()})
    ),
    grid AS (
        SELECT cohort_month, count(DISTINCT client_key) AS cohort_size,
               unnest(generate_series(0, date_diff('month', cohort_month, DATE '2026-12-01')))
                   AS months_since
        FROM active
        GROUP BY cohort_month
    )
    SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size,
           count(DISTINCT client_key) AS lapsed_clients, lapsed_clients / cohort_size AS repeat_rate
    FROM grid LEFT JOIN active USING (cohort_month, months_since)
    GROUP BY 1, 2, 3
"""

CLIENT_VERSIONS = """
    SELECT client_key, client_id, name, income, province, row_number() OVER history AS version,
           lag(archived_at) OVER history AS valid_from, archived_at AS valid_to,
           audit_id IS NULL AS is_current
    FROM (
        SELECT client_key, audit.* FROM client_audit AS audit JOIN dim_clients USING (client_id)
        UNION ALL BY NAME
        SELECT * FROM dim_clients
    )
    WINDOW history AS (PARTITION BY client_key ORDER BY archived_at NULLS LAST, audit_id)
"""

LAPSES_WITH_CLIENT_AS_OF = f"""
    SELECT lapse_id, client.client_id, full_date, audit_id,
           if(audit_id IS NULL, client.income, audit.income) AS income,
           if(audit_id IS NULL, client.province, audit.province) AS province
    FROM fct_lapses
    JOIN dim_clients AS client USING (client_key)
    JOIN ({CALENDAR}) ON date_key = lapse_date_key
    LEFT JOIN client_audit AS audit
        ON audit.client_id = client.client_id AND epoch_us(archived_at) > epoch_us(full_date)
    QUALIFY row_number() OVER (PARTITION BY lapse_id ORDER BY archived_at, audit_id) = 1
"""
