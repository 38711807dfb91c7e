"""Backfill of the client dimension from a series of deliveries.

Loading deliveries sequentially would scan the dimension once per delivery. However, a client's
prior state is just its previous delivery, or the existing dimension row if there is none. Any number
of deliveries can therefore be replayed in a single pass, with the same rows, keys and counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from lapsemart.functions.dates import utc_day
from lapsemart.operators.dedup import get_latest_per_key
from lapsemart.operators.merge import assign_surrogate_keys, find_unlogged_rows
from lapsemart.plans.dimensions import screen_clients, with_origin
from lapsemart.session import run_in_parallel
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import Load, Snapshot, open_warehouse
from lapsemart.tables import (
    CLIENT_DELIVERIES,
    CLIENT_FIELDS,
    DIM_CLIENTS,
    REJECTED_CLIENTS,
    REPLAYED_CLIENT_ROWS,
    STG_CLIENTS,
)


def get_latest_per_delivery(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest row per client and delivery, with its ``effect`` and ``superseded`` count.

    Rows are deduplicated first, so each client's window partition has one row per delivery date.
    """
    attributes = struct("name", "income", "province")
    latest_df = get_latest_per_key(
        accepted.select(*CLIENT_FIELDS, "income_imputed", "origin", "batch_date"),
        ["client_id", "batch_date"],
        ["origin"],
        superseded=count("*") - 1,
    )
    existing_df = stored.select("client_id", "client_key", attributes.alias("_stored"))
    joined_df = latest_df.join(
        get_latest_per_key(existing_df, ["client_id"], ["client_key"]),
        "client_id",
        "left",
    )
    client_window = Window.partitionBy("client_id").orderBy("batch_date")
    previous = coalesce(lag(attributes).over(client_window), "_stored")
    change_type = when(previous.isNull(), "inserted").when(
        previous == attributes, "unchanged"
    )
    return joined_df.withColumn("effect", change_type.otherwise("changed")).drop(
        "_stored"
    )


def build_delivery_report(
    latest_df: DataFrame, rejected: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return row counts by outcome and the resulting dimension size for each delivery."""
    outcomes = latest_df.select("batch_date", "effect", "superseded").union(
        rejected.select("batch_date", lit("rejected"), lit(0))
    )
    change_type = col("effect")
    report = outcomes.groupBy("batch_date").agg(
        (count("*") + F.sum("superseded")).alias("rows_staged"),
        count_if(change_type == "rejected").alias("rows_rejected"),
        F.sum("superseded").alias("rows_superseded"),
        count_if(change_type == "inserted").alias("clients_inserted"),
        count_if(change_type == "changed").alias("clients_changed"),
        count_if(change_type == "unchanged").alias("clients_unchanged"),
    )
    # The unpartitioned window has only one row per delivery in the load.
    cumulative_inserts = F.sum("clients_inserted").over(Window.orderBy("batch_date"))
    return report.withColumn(
        "clients_after", stored.agg(count("*")).scalar() + cumulative_inserts
    )


def find_unprocessed_rows(snapshot: Snapshot) -> DataFrame:
    """Return staged rows not yet backfilled. A file's delivery date is its UTC landing date."""
    batch_date = coalesce("batch_date", utc_day("landed_at"))
    staged = with_origin(snapshot.read(STG_CLIENTS)).withColumn(
        "batch_date", batch_date
    )
    return find_unlogged_rows(
        staged, snapshot.read(REPLAYED_CLIENT_ROWS), ["origin", "batch_date"]
    )


def find_pending_deliveries(snapshot: Snapshot) -> tuple[list[date], DataFrame | None]:
    """Return the pending delivery dates, oldest first, and any rows to reject with a ``reason``.

    Late-arriving rows would overwrite newer deliveries, and undated rows belong to no delivery.
    """
    unprocessed_df = find_unprocessed_rows(snapshot)
    batch_date = col("batch_date")
    high_watermark = (
        snapshot.read(CLIENT_DELIVERIES).agg(F.max(batch_date)).first()[0] or date.min
    )
    days = [
        row.batch_date for row in unprocessed_df.select(batch_date).distinct().collect()
    ]
    pending = sorted(day for day in days if day and day > high_watermark)
    if len(pending) == len(days):
        return pending, None
    reason = when(batch_date.isNull(), "MISSING_DELIVERY_DATE").when(
        batch_date <= high_watermark, "LATE_DELIVERY"
    )
    return pending, unprocessed_df.withColumn("reason", reason).filter(
        isnotnull("reason")
    )


def apply_deliveries(load: Load, days: Sequence[date]) -> None:
    """Apply the deliveries for ``days`` in date order, and log them in the same load."""
    stored = load.read(DIM_CLIENTS)
    staged = find_unprocessed_rows(load).filter(col("batch_date").isin(list(days)))
    accepted, rejected = screen_clients(staged)
    latest_df = materialize(get_latest_per_delivery(accepted, stored))

    def upsert_clients() -> int:
        latest_per_client = get_latest_per_key(
            latest_df, ["client_id"], ["batch_date"], first_seen=F.min("batch_date")
        )
        keyed_df = assign_surrogate_keys(
            latest_per_client, stored, "client_key", ["first_seen", "client_id"]
        )
        return load.upsert(DIM_CLIENTS, keyed_df)

    run_in_parallel(
        load.spark,
        upsert_clients,
        lambda: load.upsert(REJECTED_CLIENTS, rejected),
        lambda: load.append(REPLAYED_CLIENT_ROWS, staged),
        lambda: load.append(
            CLIENT_DELIVERIES, build_delivery_report(latest_df, rejected, stored)
        ),
    )


def replay_client_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    deliveries_per_load: int = 32,
) -> DataFrame:
    """Backfill the client dimension in delivery order and return per-delivery load statistics.

    A later delivery overwrites an earlier one, regardless of sequence numbers. The dimension and
    the delivery log are committed together after every ``deliveries_per_load`` deliveries, so an
    interrupted backfill resumes without applying a delivery twice. Late-arriving rows dated on or
    before the last applied delivery are quarantined.
    """
    stored = [DIM_CLIENTS, CLIENT_DELIVERIES, REPLAYED_CLIENT_ROWS]
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, inputs=[STG_CLIENTS], stored=stored
    )
    days, rejected = find_pending_deliveries(warehouse.snapshot())
    if rejected:
        with warehouse.load() as load:
            load.upsert(REJECTED_CLIENTS, rejected)
            load.append(REPLAYED_CLIENT_ROWS, rejected)
    for start in range(0, len(days), deliveries_per_load):
        with warehouse.load() as load:
            apply_deliveries(load, days[start : start + deliveries_per_load])
    return warehouse.read(CLIENT_DELIVERIES)
