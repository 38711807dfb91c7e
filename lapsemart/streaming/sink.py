"""Exactly-once ``foreachBatch`` sink that writes micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsemart.sources.scratch import short_lived_scratch
from lapsemart.sources.warehouse import Load, Warehouse

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a file stream.

    Without an ``interval``, the stream processes the available files and stops until its next run.
    With one, such as "1 minute", it polls for new files until it is stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None

    @property
    def source_options(self) -> dict[str, str]:
        # By default Spark ignores files that are a week older than the newest it has seen.
        return {"maxFilesPerTrigger": str(self.files_per_batch), "maxFileAge": "36500d"}


def make_batch_writer(
    warehouse: Warehouse,
    stream_name: str,
    apply_batch: Callable[[Load, DataFrame], object],
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` function that applies each micro-batch as one load.

    The batch ID is committed atomically with the rows, so a batch that Spark replays after a
    crash is detected and skipped.
    """
    mark_key = f"stream:{stream_name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().marks.get(mark_key, -1):
            # Spark commits streaming state only once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(warehouse.spark), warehouse.load() as load:
            load.defers_upserts = True
            apply_batch(load, batch_df)
            load.marks[mark_key] = batch_id

    return write_batch


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    apply_batch: Callable[[Load, DataFrame], object],
    pace: Pace,
) -> None:
    """Run a streaming query until it terminates, resuming from its checkpoint in the warehouse."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.root.path(f"_streams/{stream_name}"))
        .foreachBatch(make_batch_writer(warehouse, stream_name, apply_batch))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Store streaming state in RocksDB, off the heap. Existing session settings take precedence."""
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
