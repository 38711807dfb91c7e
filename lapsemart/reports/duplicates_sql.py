"""DuckDB SQL equivalents of the duplicate key reports."""

DUPLICATE_CLIENT_KEYS = """
    SELECT client_id, count(*) AS row_count,
           count(DISTINCT row(name, income, province)) AS version_count,
           version_count > 1 AS is_conflict,
           min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
    FROM stg_clients
    GROUP BY client_id
    HAVING row_count > 1
"""

RANKED_DUPLICATE_PRODUCTS = """
    SELECT seq, code AS product_code, product_code AS raw_code, product_name, tier, status,
           count(*) OVER (PARTITION BY code) AS copies,
           row_number() OVER (PARTITION BY code ORDER BY seq DESC) AS recency_rank
    FROM (SELECT *, upper(trim(product_code, ' ')) AS code FROM stg_products)
    WHERE code <> ''
    QUALIFY copies > 1
"""

DUPLICATE_FACTS = """
    SELECT policy_id, client_key, product_key, lapse_date_key, premium_amount, lapse_status,
           min(lapse_id) AS first_lapse_id, count(*) AS copies,
           coalesce(sum(premium_amount) - min(premium_amount), 0)::DECIMAL(24, 2) AS surplus_premium
    FROM fct_lapses
    WHERE trim(policy_id, ' ') <> ''
    GROUP BY ALL
    HAVING copies > 1
"""
