"""End-to-end warehouse runs, composed of the steps in this package."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit

from lapsemart.functions.money import MONEY_TOTAL_TYPE
from lapsemart.plans.catalog import publish_to_catalog
from lapsemart.plans.cleaning import (
    archive_superseded_clients,
    fill_incomes,
    normalize_product_staging,
)
from lapsemart.plans.dimensions import (
    CLIENTS,
    PRODUCTS,
    complete_calendar,
    validate_clients,
    to_client_records,
)
from lapsemart.plans.facts import rebuild_facts
from lapsemart.plans.quality import log_checks
from lapsemart.plans.staging import FILE_FEEDS, locate_feeds, stage_feeds
from lapsemart.plans.views import SUMMARY_COLUMNS, publish_views
from lapsemart.session import run_in_parallel
from lapsemart.sources.scratch import short_lived_scratch
from lapsemart.sources.warehouse import Load, Snapshot, Warehouse, open_warehouse
from lapsemart.tables import (
    ACCEPTED_CLIENTS,
    CLIENT_AUDIT,
    DIM_CLIENTS,
    DIM_PRODUCTS,
    FCT_LAPSES,
    QUALITY_LOG,
    RAW_LAPSES,
    REJECTED_CLIENTS,
    STG_CLIENTS,
    STG_LAPSES,
    STG_PRODUCTS,
    WAREHOUSE_TABLES,
)

log = logging.getLogger(__name__)

Step = Callable[[Load], object]

_STAGED_INPUTS = (STG_CLIENTS, STG_PRODUCTS, RAW_LAPSES)


def screen_staged_clients(load: Load) -> None:
    """Parse and validate the staged clients once, for the upsert, audit log and quarantine."""
    validated = validate_clients(load.read(STG_CLIENTS))
    is_rejected = isnotnull("reason")
    accepted, rejected = load.write_split(
        ACCEPTED_CLIENTS, REJECTED_CLIENTS, validated, is_rejected
    )
    load.replace(ACCEPTED_CLIENTS, accepted)
    load.upsert(REJECTED_CLIENTS, rejected)


def upsert_screened_clients(load: Load, facts: DataFrame | None = None) -> int:
    return CLIENTS.upsert(
        load, to_client_records(load.read(ACCEPTED_CLIENTS)), facts=facts
    )


def archive_screened_clients(load: Load) -> int:
    return archive_superseded_clients(
        load, to_client_records(load.read(ACCEPTED_CLIENTS))
    )


_DIMENSION_STEPS: Mapping[str, Step] = {
    "calendar": complete_calendar,
    "clients": upsert_screened_clients,
    "products": PRODUCTS.load_staged,
    "audit": archive_screened_clients,
}


def run_warehouse(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    run_name: str | None = None,
    *,
    landing_dir: str | None = None,
    stop_after: str | None = None,
) -> None:
    """Load dimensions, archive duplicates, impute incomes, rebuild facts and run quality checks.

    If ``landing_dir`` is set, the landed files are staged first. Changes become visible to readers
    only after every step succeeds. Progress is checkpointed, so calling again with the same
    ``run_name`` resumes the run, or is a no-op once it is published. ``stop_after``
    names a step after which to pause the run.
    """
    phases = _build_phases(
        locate_feeds(warehouse.spark, landing_dir) if landing_dir else None
    )
    if stop_after and not any(stop_after in steps for steps in phases):
        raise ValueError(f"The run has no step {stop_after}")
    run = warehouse.run(run_name or uuid4().hex, run_time)
    if run.is_published:
        return
    run.create(*WAREHOUSE_TABLES)
    for steps in phases:
        pending = {
            name: step for name, step in steps.items() if name not in run.finished_steps
        }
        if pending:
            run_steps_in_parallel(run, *pending.values())
            run.save_progress(pending)
            log.info("Finished %s", ", ".join(pending))
        if stop_after in steps:
            return
    run.publish()


def _build_phases(paths: Mapping[str, str] | None) -> Sequence[Mapping[str, Step]]:
    """Group a run's steps into sequential phases, each made up of independent steps."""
    facts_step = partial(rebuild_facts, source=STG_LAPSES if paths else RAW_LAPSES)
    staging_phases = [{"staging": partial(stage_feeds, paths=paths)}] if paths else []
    return [
        *staging_phases,
        {"screening": screen_staged_clients},
        _DIMENSION_STEPS,
        {"incomes": fill_incomes, "facts": facts_step},
        {"checks": log_checks},
    ]


def run_steps_in_parallel(load: Load, *steps: Step) -> None:
    """Run steps in parallel, then free their scratch space. Results must be stored in the load."""
    with short_lived_scratch(load.spark):
        run_in_parallel(load.spark, *(partial(step, load) for step in steps))


def publish_warehouse_views(warehouse: Warehouse, database: str | None) -> DataFrame:
    """Publish the session-scoped views, plus persistent catalog views if ``database`` is set."""
    if database:
        publish_to_catalog(warehouse, database)
    return publish_views(warehouse)


def warehouse_first_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    run_name: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the full star schema from staged rows and return the analytical view.

    Only the staged clients, products and lapses are read from ``data_dir``. Pass a
    ``run_name`` to make the run resumable after a failure, and a catalog ``database``
    to create persistent views.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, inputs=_STAGED_INPUTS)
    run_warehouse(warehouse, run_time, run_name)
    return publish_warehouse_views(warehouse, database)


def warehouse_run_from_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    run_name: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the pipeline from landed files to the analytical view, updating the stored dimensions.

    For each client or product, the last record in the most recently landed file is kept. Pass
    a ``run_name`` to make the run resumable after a failure, and a catalog ``database``
    to create persistent views.
    """
    locate_feeds(spark, data_dir)
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, stored=[DIM_CLIENTS, DIM_PRODUCTS]
    )
    run_warehouse(warehouse, run_time, run_name, landing_dir=data_dir)
    return publish_warehouse_views(warehouse, database)


def resume_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    stop_after: str = "audit",
) -> DataFrame:
    """Simulate a recovery: stop a run partway, resume it and return the tables' control totals.

    The resumed run relies only on the state saved in the warehouse. The totals match those of
    an uninterrupted run.
    """
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, inputs=_STAGED_INPUTS, stored=WAREHOUSE_TABLES
    )
    run_name = uuid4().hex
    run_warehouse(warehouse, run_time, run_name, stop_after=stop_after)
    run_warehouse(warehouse, run_time, run_name)
    return compute_control_totals(warehouse.snapshot())


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return each table's row count, distinct key count and monetary column total, if any."""
    totals = []
    for table in WAREHOUSE_TABLES:
        df = snapshot.read(table)
        amount_sums = (
            F.sum(name)
            for name in ("income", "premium_amount")
            if name in table.columns
        )
        totals.append(
            df.agg(
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct(df.columns[0]).alias("distinct_keys"),
                next(amount_sums, lit(None))
                .cast(MONEY_TOTAL_TYPE)
                .alias("amount_total"),
            )
        )
    return reduce(DataFrame.union, totals)


def clean_and_check_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Atomically normalise products, archive duplicates, impute incomes and log quality checks.

    Does not load any dimension. Publishes both views and returns this run's five check results.
    """
    warehouse = open_warehouse(
        spark,
        data_dir,
        warehouse_dir,
        inputs=[STG_CLIENTS, STG_PRODUCTS],
        stored=[DIM_CLIENTS, DIM_PRODUCTS, FCT_LAPSES, CLIENT_AUDIT, QUALITY_LOG],
    )
    with warehouse.load(run_time) as load:
        run_steps_in_parallel(
            load, normalize_product_staging, archive_superseded_clients, fill_incomes
        )
        results = log_checks(load)
    publish_views(warehouse)
    return results.select(*SUMMARY_COLUMNS)


def create_staging_task(warehouse: Warehouse) -> None:
    """First task of the dimension refresh: create any missing tables."""
    with warehouse.load() as load:
        load.create(STG_CLIENTS, STG_PRODUCTS, *WAREHOUSE_TABLES)


def load_staging_task(warehouse: Warehouse, landing_dir: str) -> None:
    """Second task: overwrite the client and product staging tables from the landed files."""
    with warehouse.load() as load:
        stage_feeds(load, locate_feeds(load.spark, landing_dir, FILE_FEEDS))


def build_dimensions_task(
    warehouse: Warehouse, run_time: datetime | None = None
) -> None:
    """Third task: load the three dimensions and archive the superseded client rows."""
    with warehouse.load(run_time) as load:
        screen_staged_clients(load)
        run_steps_in_parallel(load, *_DIMENSION_STEPS.values())


def clean_and_check_task(
    warehouse: Warehouse, run_time: datetime | None = None
) -> None:
    """Fourth task: normalise staged products, impute incomes, log checks and publish the views."""
    with warehouse.load(run_time) as load:
        run_steps_in_parallel(load, normalize_product_staging, fill_incomes)
        log_checks(load)
    publish_views(warehouse)


def refresh_dimensions_from_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Refresh the dimensions from the client and product files and return the client dimension.

    The four tasks share data only through tables and each commits its own changes, so a scheduler
    can also run them individually. Lapses are not loaded.
    """
    locate_feeds(spark, data_dir, FILE_FEEDS)
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, stored=[DIM_CLIENTS, DIM_PRODUCTS]
    )
    create_staging_task(warehouse)
    load_staging_task(warehouse, data_dir)
    build_dimensions_task(warehouse, run_time)
    clean_and_check_task(warehouse, run_time)
    return warehouse.read(DIM_CLIENTS).drop("origin")
