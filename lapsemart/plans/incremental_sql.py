"""DuckDB SQL equivalent of the run log after the three default incremental runs."""

from __future__ import annotations

from lapsemart.plans.cleaning_sql import imputed_clients_sql
from lapsemart.plans.dimensions_sql import (
    accepted_clients,
    upserted_clients,
    upserted_products,
)
from lapsemart.plans.facts_sql import PREMIUM_TOTAL, merged_facts
from lapsemart.plans.runs_sql import in_landing_order
from lapsemart.plans.staging_sql import CLIENT_RECORDS, PRODUCT_RECORDS
from lapsemart.plans.views_sql import joined_facts

_RUN_TIMES = {n: f"TIMESTAMPTZ '2027-01-0{2 * n - 1} 00:00:00+00'" for n in (1, 2, 3)}


def _rows_for_run(table: str, arrival_col: str, run: int) -> str:
    elapsed_runs = " + ".join(
        f"({arrival_col} >= {_RUN_TIMES[n]})::INTEGER" for n in (1, 2)
    )
    return f"(SELECT * FROM {table} WHERE 1 + {elapsed_runs} = {run})"


def _tables_after(run: int) -> str:
    clients, products = (
        _rows_for_run(table, "landed_at", run)
        for table in ("client_rows", "product_rows")
    )
    lapses = _rows_for_run("raw_lapses", "received_at", run)
    previous_facts = f"facts_{run - 1}"
    dimensions = f"clients_{run}", f"products_{run}"
    client_upsert_sql = upserted_clients(clients, f"clients_{run - 1}", previous_facts)
    return f"""
        clients_{run} AS MATERIALIZED ({imputed_clients_sql(f"({client_upsert_sql})")}),
        products_{run} AS MATERIALIZED (
            {upserted_products(products, f"products_{run - 1}", previous_facts)}
        ),
        facts_{run} AS MATERIALIZED ({merged_facts(previous_facts, lapses, *dimensions)}),
        log_{run} AS MATERIALIZED (
            SELECT {_RUN_TIMES[run]} AS run_time,
                   (SELECT count(*) FROM {_rows_for_run("files", "landed_at", run)}) AS files_taken,
                   (SELECT count(*) FROM {lapses}) AS lapse_rows_taken,
                   (SELECT count(*) FROM clients_{run}) AS client_count,
                   (SELECT count(*) FROM products_{run}) AS product_count,
                   (SELECT count(*) FROM facts_{run}) AS fact_count,
                   (SELECT count(*) - count(DISTINCT client_id) FROM ({accepted_clients(clients)}))
                       + (SELECT audit_count FROM log_{run - 1}) AS audit_count,
                   (SELECT count(*) + {5 * run} FROM quality_log) AS check_count,
                   (SELECT coalesce(sum(income), 0)::DECIMAL(24, 2) FROM clients_{run})
                       AS income_total,
                   count(*) AS view_count,
                   {PREMIUM_TOTAL} AS view_premium
            FROM ({joined_facts(f"facts_{run}", *dimensions)})
        )
    """


RUN_LOG_AFTER_CATCHUP = f"""
    WITH files AS (FROM client_files UNION ALL FROM product_files),
         client_rows AS MATERIALIZED {in_landing_order(CLIENT_RECORDS)},
         product_rows AS MATERIALIZED {in_landing_order(PRODUCT_RECORDS)},
         clients_0 AS (FROM dim_clients),
         products_0 AS (FROM dim_products),
         facts_0 AS (FROM fct_lapses),
         log_0 AS (SELECT count(*) AS audit_count FROM client_audit),
         {", ".join(map(_tables_after, _RUN_TIMES))}
    FROM log_1 UNION ALL FROM log_2 UNION ALL FROM log_3
"""
