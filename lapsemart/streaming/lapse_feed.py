"""Streaming jobs that incrementally update tables as lapse files land.

Lapses can arrive months late and must still be counted, so these streams use no watermark. The
results do not depend on arrival order, batch boundaries or restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    struct,
)

from lapsemart.functions.dates import in_calendar, utc_day
from lapsemart.functions.money import total
from lapsemart.functions.text import is_blank, normalize_code
from lapsemart.operators.checks import check_status
from lapsemart.operators.dedup import get_latest_per_key
from lapsemart.operators.merge import find_new_rows, prefilter_target
from lapsemart.plans.facts import (
    filter_to_lapse_dates,
    resolve_keys,
    with_product_columns,
)
from lapsemart.plans.quality import INVALID_DATES, MISSING_CLIENTS, MISSING_PRODUCTS
from lapsemart.reports.integrity import LATE_AFTER_DAYS, arrival_delay_days
from lapsemart.sources.landing import stream_rows
from lapsemart.sources.scratch import persisted
from lapsemart.sources.warehouse import Load, open_warehouse
from lapsemart.streaming.sink import Pace, run_stream, state_on_disk
from lapsemart.tables import (
    ARRIVAL_CHECKS,
    DAILY_LAPSE_TOTALS,
    DIM_CLIENTS,
    DIM_PRODUCTS,
    INGESTED_LAPSES,
    LAPSE_FIELDS,
    POLICY_STATES,
    RAW_LAPSES,
    Table,
)


def deduplicate_batch(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Return the batch's distinct rows that are not in ``target``, using null-safe equality.

    The target table serves as the deduplication state. Only the batch's dates are read from it.
    """
    row_struct = struct(*LAPSE_FIELDS).alias("row")
    rows = batch.select(*LAPSE_FIELDS).distinct().select(row_struct)
    if not target.isEmpty():
        existing = prefilter_target(
            filter_to_lapse_dates(batch, target).select(row_struct), rows, ["row"]
        )
        rows = find_new_rows(rows, existing, ["row"])
    return rows.select("row.*")


def ingest_lapses(load: Load, batch: DataFrame) -> int:
    """Append the batch's new rows with their dimension keys, and return the row count."""
    with persisted(batch):
        new_rows = deduplicate_batch(batch, load.read(INGESTED_LAPSES))
        facts = resolve_keys(
            new_rows, load.read(DIM_CLIENTS), load.read(DIM_PRODUCTS), skew_of=batch
        )
        return load.append(INGESTED_LAPSES, facts)


def add_daily_totals(load: Load, batch: DataFrame) -> None:
    """Add a batch's lapses to the running totals by lapse date and product tier."""
    products = load.read(DIM_PRODUCTS).select("product_code", "product_key", "tier")
    tiers = get_latest_per_key(products, ["product_code"], ["product_key"])
    valid_rows = batch.filter(in_calendar(load.spark, "lapse_date"))
    lapses = with_product_columns(valid_rows, tiers, "inner")
    totals = lapses.groupBy("lapse_date", "tier").agg(
        count("*").alias("lapse_count"),
        total("premium_amount").alias("premium_total"),
        count_if(arrival_delay_days() > LATE_AFTER_DAYS).alias("late_count"),
    )
    totals = _merge_counts(load, DAILY_LAPSE_TOTALS, totals, ["lapse_date", "tier"])
    load.replace(DAILY_LAPSE_TOTALS, totals)


def add_arrival_checks(load: Load, batch: DataFrame) -> None:
    """Run the three foreign-key checks on a batch and accumulate the results by arrival date."""
    lapses = resolve_keys(batch, load.read(DIM_CLIENTS), load.read(DIM_PRODUCTS))
    failures = create_map(
        lit(MISSING_CLIENTS.name),
        count_if(isnull("client_key")),
        lit(MISSING_PRODUCTS.name),
        count_if(isnull("product_key")),
        lit(INVALID_DATES.name),
        count_if(~in_calendar(load.spark, "lapse_date")),
    )
    daily_failures = lapses.groupBy(utc_day("received_at").alias("received_date")).agg(
        failures.alias("failures"), count("*").alias("rows_checked")
    )
    counts = daily_failures.select(
        "received_date",
        explode("failures").alias("check_name", "rows_affected"),
        "rows_checked",
    )
    checks = _merge_counts(
        load, ARRIVAL_CHECKS, counts, ["received_date", "check_name"]
    )
    load.replace(
        ARRIVAL_CHECKS, checks.withColumn("status", check_status(col("rows_affected")))
    )


def _merge_counts(
    load: Load, table: Table, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum a batch's counts with the table's existing counts, grouped by ``keys``."""
    sums = (F.sum(name).alias(name) for name in counts.columns if name not in keys)
    return (
        counts.union(load.read(table).select(*counts.columns)).groupBy(*keys).agg(*sums)
    )


def get_latest_policy_states(lapses: DataFrame) -> DataFrame:
    """Return each policy's latest status, holder and premium from batch or streaming input.

    Events are ordered by lapse date, with ties broken by arrival time. Rows with a blank policy
    ID, a blank status or a lapse date that is not in the calendar are ignored.
    """
    has_required_fields = ~is_blank("policy_id") & ~is_blank("lapse_status")
    events = lapses.filter(
        has_required_fields & in_calendar(lapses.sparkSession, "lapse_date")
    ).select(
        "policy_id",
        col("lapse_date").alias("status_date"),
        "received_at",
        normalize_code("lapse_status").alias("current_status"),
        "premium_amount",
        "client_id",
    )
    states = get_latest_per_key(
        events,
        ["policy_id"],
        ["status_date", "received_at", "current_status", "premium_amount", "client_id"],
        first_date=F.min("status_date"),
        row_count=count("*"),
    )
    return states.select(*POLICY_STATES.columns)


def stream_lapse_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append landed lapses as facts, deduplicating against the table's full history.

    Rows that differ in premium or spelling are not duplicates. Returns the target table.
    """
    stored = [DIM_CLIENTS, DIM_PRODUCTS, INGESTED_LAPSES]
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=stored)
    lapses = stream_rows(spark, data_dir, RAW_LAPSES, **pace.source_options)
    run_stream(lapses, warehouse, "lapse_ingest", ingest_lapses, pace)
    return warehouse.read(INGESTED_LAPSES).select(*INGESTED_LAPSES.columns)


def stream_daily_lapse_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain lapse counts and premium totals per day and tier, including late-arriving rows.

    Rows need a lapse date in the calendar and a known product, and are not deduplicated.
    ``late_count`` is the number of rows that arrived more than a week after their lapse date.
    """
    stored = [DIM_PRODUCTS, DAILY_LAPSE_TOTALS]
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=stored)
    lapses = stream_rows(spark, data_dir, RAW_LAPSES, **pace.source_options)
    run_stream(lapses, warehouse, "daily_lapse_totals", add_daily_totals, pace)
    return warehouse.read(DAILY_LAPSE_TOTALS)


def stream_quality_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Check incoming lapses for unknown clients, products and dates, per UTC arrival date.

    Both passed and failed checks are recorded; a failure does not stop the stream.
    """
    stored = [DIM_CLIENTS, DIM_PRODUCTS, ARRIVAL_CHECKS]
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=stored)
    lapses = stream_rows(spark, data_dir, RAW_LAPSES, **pace.source_options)
    run_stream(lapses, warehouse, "quality_checks", add_arrival_checks, pace)
    return warehouse.read(ARRIVAL_CHECKS)


def stream_policy_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each policy's current status, holder and premium from out-of-order events.

    Spark keeps one small state row per policy, and each batch upserts only the changed policies.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=[POLICY_STATES])
    changes = get_latest_policy_states(
        stream_rows(spark, data_dir, RAW_LAPSES, **pace.source_options)
    )
    with state_on_disk(spark):
        run_stream(changes, warehouse, "policy_status", _store_policy_states, pace)
    return warehouse.read(POLICY_STATES)


def _store_policy_states(load: Load, changed: DataFrame) -> None:
    load.upsert(POLICY_STATES, changed)
