"""DuckDB reference SQL for the output of the staging jobs, computed over bundled files."""

from __future__ import annotations


def split_fields(line: str, separator: str) -> str:
    """Return a SQL expression that splits a line into a list of fields and unquotes them."""
    quoted_pattern = """'(?s)^"((?:[^"]|"")*)"?(.*)'"""
    return f"""list_transform(
        regexp_extract_all(
            '{separator}' || {line}, '[{separator}]((?:"(?:[^"]|"")*)?[^{separator}]*)', 1
        ),
        lambda field: CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"')
                 || regexp_extract(field, {quoted_pattern}, 2)
            ELSE field END
    )"""


def _lines(files: str, separator: str) -> str:
    return rf"""
        SELECT *, {split_fields("line", separator)} AS fields
        FROM (
            SELECT file_id, landed_at,
                   unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT *, regexp_split_to_array(
                    regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
                FROM {files}
            )
        )
        WHERE line <> ''
    """


CLIENT_HEADERS = rf"""
    SELECT file_id, line_no AS header_no,
           list_transform(fields, lambda name:
               replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), ' ', '_')) AS names,
           len(list_distinct(names)) < len(names) AS has_collision
    FROM ({_lines("client_files", ",")})
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
"""

CLIENT_RECORDS = f"""
    SELECT 'clients' AS feed, file_id, landed_at, line_no, line,
           nullif(fields[list_position(names, 'client_id')], '') AS client_id,
           nullif(fields[list_position(names, 'name')], '') AS name,
           nullif(fields[list_position(names, 'income')], '') AS income,
           nullif(fields[list_position(names, 'province')], '') AS province,
           CASE WHEN has_collision THEN 'HEADER_COLLISION'
                WHEN len(fields) < len(names) THEN 'TOO_FEW_FIELDS'
                WHEN len(fields) > len(names) THEN 'TOO_MANY_FIELDS' END AS reason
    FROM ({_lines("client_files", ",")}) JOIN ({CLIENT_HEADERS}) USING (file_id)
    WHERE line_no > header_no
"""

PRODUCT_RECORDS = f"""
    SELECT 'products' AS feed, file_id, landed_at, line_no, line, fields,
           nullif(fields[1], '') AS product_code, nullif(fields[2], '') AS product_name,
           nullif(fields[3], '') AS tier, nullif(fields[4], '') AS status,
           CASE WHEN len(fields) < 4 THEN 'TOO_FEW_FIELDS'
                WHEN len(fields) > 4 THEN 'TOO_MANY_FIELDS' END AS reason
    FROM ({_lines("product_files", "|")})
    WHERE line_no > 1
"""

STAGED_CLIENT_FILES = f"""
    SELECT file_id, client_id, name, income, province FROM ({CLIENT_RECORDS}) WHERE reason IS NULL
"""

STAGED_PRODUCT_FILES = f"""
    SELECT file_id, product_code, product_name, tier, status
    FROM ({PRODUCT_RECORDS}) WHERE reason IS NULL
"""

STAGED_LAPSES = """
    SELECT client_id, product_code, lapse_date, policy_id, premium_amount, lapse_status
    FROM raw_lapses
"""

STAGING_COUNTS = f"""
    SELECT 'clients' AS feed, count(*) AS rows_read,
           count(*) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
    FROM ({CLIENT_RECORDS})
    UNION ALL
    SELECT 'products', count(*), count(*) - count(reason), count(reason) FROM ({PRODUCT_RECORDS})
    UNION ALL
    SELECT 'lapses', count(*), count(*), 0 FROM raw_lapses
"""

MALFORMED_LINES = f"""
    SELECT feed, file_id, line_no, line, reason FROM ({CLIENT_RECORDS}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT feed, file_id, line_no, line, reason FROM ({PRODUCT_RECORDS}) WHERE reason IS NOT NULL
"""
