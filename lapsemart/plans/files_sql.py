"""DuckDB SQL equivalents of the file-level jobs, run over bundled files."""

from lapsemart.plans.staging_sql import CLIENT_HEADERS, PRODUCT_RECORDS

FILE_CHECKSUMS = """
    SELECT feed, file_id, file_name, strlen(content) AS size_bytes, sha256(content) AS sha256,
           CASE WHEN lag(content) OVER deliveries IS NULL THEN 'NEW'
                WHEN lag(content) OVER deliveries = content THEN 'UNCHANGED'
                ELSE 'CHANGED' END AS delivery
    FROM (
        SELECT 'clients' AS feed, * FROM client_files
        UNION ALL
        SELECT 'products', * FROM product_files
    )
    WINDOW deliveries AS (PARTITION BY feed, file_name ORDER BY landed_at, file_id)
"""

HEADER_DRIFT = f"""
    SELECT file_id, header_columns,
           list_filter(staged, lambda c: NOT list_contains(header_columns, c)) AS missing_columns,
           list_filter(header_columns, lambda c: NOT list_contains(staged, c)) AS extra_columns,
           coalesce(has_collision, false) AS has_collision
    FROM (
        SELECT file_id, has_collision, coalesce(names, []) AS header_columns,
               ['client_id', 'name', 'income', 'province'] AS staged
        FROM client_files LEFT JOIN ({CLIENT_HEADERS}) USING (file_id)
    )
"""

CONVERTED_PRODUCT_LINES = f"""
    SELECT file_id, 1::BIGINT AS line_no, '"product_code","product_name","tier","status"' AS line
    FROM product_files
    UNION ALL
    SELECT file_id, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_no),
           array_to_string(['"' || replace(field, '"', '""') || '"' FOR field IN fields], ',')
    FROM ({PRODUCT_RECORDS}) WHERE reason IS NULL
"""
