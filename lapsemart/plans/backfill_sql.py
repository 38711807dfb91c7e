"""DuckDB reference query for the backfill delivery report."""

from lapsemart.plans.dimensions_sql import accepted_clients

DELIVERY_REPORT = f"""
    WITH accepted AS ({accepted_clients()}),
    versions AS (
        SELECT client_id, NULL::DATE AS batch_date, row(name, income, province) AS version
        FROM dim_clients
        UNION ALL
        SELECT client_id, batch_date, row(name, income, province) FROM accepted
        QUALIFY seq = max(seq) OVER (PARTITION BY client_id, batch_date)
    ),
    effects AS (
        SELECT batch_date, count(*) AS winners, count(*) FILTER (place = 1) AS inserted,
               count(*) FILTER (place > 1 AND version IS DISTINCT FROM earlier) AS changed
        FROM (
            SELECT *, row_number() OVER history AS place, lag(version) OVER history AS earlier
            FROM versions
            WINDOW history AS (PARTITION BY client_id ORDER BY batch_date NULLS FIRST)
        )
        GROUP BY batch_date
    ),
    counts AS (
        SELECT batch_date, staged, coalesce(COLUMNS('accepted|winners|inserted|changed'), 0)
        FROM (SELECT batch_date, count(*) AS staged FROM stg_clients GROUP BY ALL)
        LEFT JOIN (SELECT batch_date, count(*) AS accepted FROM accepted GROUP BY ALL)
            USING (batch_date)
        LEFT JOIN effects USING (batch_date)
    )
    SELECT batch_date, staged AS rows_staged, staged - accepted AS rows_rejected,
           accepted - winners AS rows_superseded, inserted AS clients_inserted,
           changed AS clients_changed, winners - inserted - changed AS clients_unchanged,
           ((SELECT count(*) FROM dim_clients) + sum(inserted) OVER (ORDER BY batch_date))::BIGINT
               AS clients_after
    FROM counts
"""
