"""DuckDB SQL reference implementations of the quality and URL queries."""

QUALITY_VERDICTS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               list_filter(string_split(body, chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT doc_id, place,
               word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading AS run
        FROM placed
        WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE run IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place) AS repeat_words
        FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated)
        GROUP BY doc_id
    )
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           NOT base_failed
               AND word_chars BETWEEN 2 * n_words AND 12 * n_words
               AND 10 * n_symbols <= n_words
               AND 10 * len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{L}')))
                   <= 3 * n_words
               AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
               AND 2 * n_dup_lines <= len(lines) AS kept
    FROM texts LEFT JOIN covered USING (doc_id)
"""

URL_VERDICTS = r"""
    WITH parsed AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), sites(site, prefix, stated) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
               ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'),
               ('net', '/fr/', 'block')
    ), judged AS (
        SELECT page_id, host, path, site || prefix AS rule, stated,
               CASE WHEN site IS NOT NULL THEN NULL
                    WHEN regexp_matches(host, 'casino|payday-loan|pills|porn|viagra|xxx')
                    THEN 'spam host'
                    WHEN regexp_matches(path, '\.(apk|exe|gif|iso|jpg|mp3|mp4|png|zip)$')
                    THEN 'binary file'
                    WHEN regexp_matches(path, '/login$|/(login|cart|wp-admin)/')
                    THEN 'account page' END AS junk_rule
        FROM parsed
        LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
    )
    SELECT page_id, host, path, rule,
           coalesce(stated, if(junk_rule IS NULL, 'allow', 'block')) AS verdict, junk_rule
    FROM judged
"""
