"""DuckDB SQL equivalent of the row counts reported after publishing to an empty database."""

from lapsemart.plans.dimensions_sql import CALENDAR, UPSERTED_CLIENTS, UPSERTED_PRODUCTS

PUBLISHED_ROW_COUNTS = f"""
    SELECT table_name, row_count AS rows_sent, row_count AS rows_after
    FROM (
        SELECT 'stg_clients', count(*) FROM stg_clients
        UNION ALL SELECT 'stg_products', count(*) FROM stg_products
        UNION ALL SELECT 'stg_lapses', count(*) FROM raw_lapses
        UNION ALL SELECT 'dim_date', count(*) FROM ({CALENDAR})
        UNION ALL SELECT 'dim_clients', count(*) FROM ({UPSERTED_CLIENTS})
        UNION ALL SELECT 'dim_products', count(*) FROM ({UPSERTED_PRODUCTS})
    ) AS tables(table_name, row_count)
"""
