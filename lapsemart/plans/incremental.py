"""Incrementally load newly landed input into the warehouse.

Ingested files and lapse rows are recorded in tracking tables by the same load that applies them.
New input is detected from those tables rather than by timestamp, so late-arriving data is never
missed and nothing is ingested twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from lapsemart.functions.money import total
from lapsemart.operators.merge import find_new_rows
from lapsemart.plans import runs
from lapsemart.plans.cleaning import fill_incomes
from lapsemart.plans.dimensions import PRODUCTS, complete_calendar
from lapsemart.plans.facts import merge_facts, get_unmergeable_lapses, get_new_lapses
from lapsemart.plans.quality import log_checks
from lapsemart.plans.staging import locate_feeds, stage_clients, stage_products
from lapsemart.plans.views import analytical_lapses
from lapsemart.sources.landing import read_landed_files, read_landed_rows
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import Load, Warehouse, open_warehouse
from lapsemart.tables import (
    CLIENT_AUDIT,
    DIM_CLIENTS,
    DIM_DATE,
    DIM_PRODUCTS,
    FCT_LAPSES,
    NEW_LAPSES,
    QUALITY_LOG,
    RAW_LAPSES,
    RUN_LOG,
    STG_LAPSES,
    TAKEN_FILES,
    TAKEN_LAPSES,
    UNMERGED_LAPSES,
    Table,
)

# Default run times for a catch-up.
RUN_TIMES = tuple(datetime(2027, 1, day, tzinfo=timezone.utc) for day in (1, 3, 5))

_TRACKING_TABLES = (TAKEN_FILES, TAKEN_LAPSES, RUN_LOG)
_STORED_TABLES = (
    DIM_CLIENTS,
    DIM_PRODUCTS,
    FCT_LAPSES,
    CLIENT_AUDIT,
    QUALITY_LOG,
    *_TRACKING_TABLES,
)


def run_increment(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    run_time: datetime,
    until: datetime | None,
) -> None:
    """Atomically load new input that arrived before ``until``, or all of it if ``until`` is None.

    Runs are identified by ``run_time``; a run that is already published is skipped.
    """
    run = warehouse.run(
        f"increment {run_time.astimezone(timezone.utc).isoformat()}", run_time
    )
    if run.is_published:
        return
    run.create(DIM_DATE, *_STORED_TABLES)
    facts = run.read(FCT_LAPSES)
    runs.run_steps_in_parallel(
        run,
        partial(_load_clients, path=paths["clients"], until=until, facts=facts),
        partial(_load_products, path=paths["products"], until=until, facts=facts),
        partial(_ingest_new_lapses, path=paths["lapses"], until=until),
    )
    runs.run_steps_in_parallel(
        run, complete_calendar, fill_incomes, partial(merge_facts, source=NEW_LAPSES)
    )
    log_checks(run)
    run.append(RUN_LOG, _build_run_log_entry(run))
    run.publish()


def _register_new_files(
    load: Load, feed: str, path: str, until: datetime | None
) -> DataFrame:
    """Mark the feed's new files as ingested and return them."""
    files = (
        read_landed_files(load.spark, path)
        .drop("content")
        .filter(_before("landed_at", until))
    )
    files = files.withColumns({"feed": lit(feed), "taken_at": lit(load.run_time)})
    new_files = materialize(
        find_new_rows(files, load.read(TAKEN_FILES), ["feed", "file_id"])
    )
    load.append(TAKEN_FILES, new_files)
    return new_files


def _load_clients(
    load: Load, path: str, until: datetime | None, facts: DataFrame
) -> None:
    stage_clients(load, path, only=_register_new_files(load, "clients", path, until))
    runs.screen_staged_clients(load)
    upsert = partial(runs.upsert_screened_clients, facts=facts)
    runs.run_steps_in_parallel(load, upsert, runs.archive_screened_clients)


def _load_products(
    load: Load, path: str, until: datetime | None, facts: DataFrame
) -> None:
    stage_products(load, path, only=_register_new_files(load, "products", path, until))
    PRODUCTS.load_staged(load, facts=facts)


def _ingest_new_lapses(load: Load, path: str, until: datetime | None) -> None:
    """Write new lapse rows once; the staging, merge source and tracking tables share the files."""
    landed_df = read_landed_rows(load.spark, path, RAW_LAPSES).filter(
        _before("received_at", until)
    )
    new_lapses = load.write(
        NEW_LAPSES, get_new_lapses(landed_df, load.read(TAKEN_LAPSES))
    )
    load.replace(NEW_LAPSES, new_lapses)
    load.replace(STG_LAPSES, new_lapses)
    load.append(TAKEN_LAPSES, new_lapses)
    load.append(UNMERGED_LAPSES, get_unmergeable_lapses(load.read(NEW_LAPSES)))


def _before(arrival_col: str, until: datetime | None) -> Column:
    return isnull(arrival_col) | (col(arrival_col) < lit(until)) if until else lit(True)


def _build_run_log_entry(load: Load) -> DataFrame:
    """Build the run log row for this run."""

    def count_rows(source: DataFrame | Table) -> Column:
        return (
            (load.read(source) if isinstance(source, Table) else source)
            .agg(count("*"))
            .scalar()
        )

    run_time = lit(load.run_time)
    view_stats = analytical_lapses(load, ["premium_amount"]).agg(
        count("*").alias("view_count"), total("premium_amount").alias("view_premium")
    )
    return view_stats.withColumns(
        {
            "run_time": run_time,
            "files_taken": count_rows(
                load.read(TAKEN_FILES).filter(col("taken_at") == run_time)
            ),
            "lapse_rows_taken": count_rows(NEW_LAPSES),
            "client_count": count_rows(DIM_CLIENTS),
            "product_count": count_rows(DIM_PRODUCTS),
            "fact_count": count_rows(FCT_LAPSES),
            "audit_count": count_rows(CLIENT_AUDIT),
            "check_count": count_rows(QUALITY_LOG),
            "income_total": load.read(DIM_CLIENTS).agg(total("income")).scalar(),
        }
    )


def load_new_input(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    until: datetime | None = None,
    clients: str | None = None,
    products: str | None = None,
    lapses: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the files and lapse rows that the warehouse has not ingested yet.

    The run upserts both dimensions, archives superseded clients, imputes incomes, merges the lapses
    and logs the quality checks, then publishes atomically. ``clients``, ``products`` and ``lapses``
    each override the default file or directory in ``data_dir``. Input that arrived at or after
    ``until`` is deferred to a later run. Returns the run log.
    """
    paths = locate_feeds(
        spark, data_dir, clients=clients, products=products, lapses=lapses
    )
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=_STORED_TABLES)
    run_increment(warehouse, paths, run_time or warehouse.now(), until)
    runs.publish_warehouse_views(warehouse, database)
    return warehouse.read(RUN_LOG)


def incremental_warehouse_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Catch up on several runs of ``load_new_input``, and return the run log.

    Each run ingests input that arrived before its run time, and the last ingests all remaining
    input. The log records each run's input counts and the resulting table and view row counts.
    """
    paths = locate_feeds(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=_STORED_TABLES)
    for run_time in sorted(run_times):
        run_increment(
            warehouse, paths, run_time, run_time if run_time < max(run_times) else None
        )
    return warehouse.read(RUN_LOG)
