"""N-gram counting for a Kneser-Ney model, with one Spark shuffle per order.

Counts are shuffled as matrices with one column per n-gram: word ids, then additive count fields.
They are pre-aggregated in each task and partitioned by the hash of the full n-gram, so no word or
phrase is a hot key. The task that aggregates a shard writes it and emits counts for the next lower
order: each n-gram adds to its suffix's continuation count and to its prefix's successor counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, GroupedData

from lapsemart.llm.batches import narrow, run_starts
from lapsemart.llm.hash_arrays import HashMapLayout, hash_columns

BLOCK_SCHEMA = "shard int, ngrams long, value_bytes long, block binary"

# A lower-order n-gram has five count fields: its own count, the total count of the (n+1)-grams
# it is a prefix of, and how many of those have a count of 1, 2 and 3+.
LOWER_ORDER_COUNT_FIELDS = 5

_NGRAMS_BEFORE_SUMMING = 1 << 21


def partition_ngram_counts(
    words: Sequence[np.ndarray],
    count_fields: Sequence[np.ndarray],
    layout: HashMapLayout,
) -> Iterator[pa.RecordBatch]:
    """Sum the count fields by n-gram and emit one compressed block per shard."""
    if not len(words[0]):
        return
    hashes = hash_columns(words)
    sort_order = np.argsort(words[0].astype(np.uint64) << 28 | hashes >> 36)
    sort_order = sort_order[
        np.argsort(narrow(layout.shard_of(hashes))[sort_order], kind="stable")
    ]
    hashes, counts = _merge_adjacent_ngrams(hashes, words, count_fields, sort_order)
    shards = layout.shard_of(hashes)
    starts = run_starts(shards)
    blocks = np.split(counts, starts[1:], axis=1)
    sizes = pa.array([block.shape[1] for block in blocks])
    columns = [
        shards[starts].astype(np.int32),
        sizes,
        *zip(*map(_compress_counts, blocks)),
    ]
    yield pa.record_batch(columns, names=["shard", "ngrams", "value_bytes", "block"])


def store_all_orders(
    blocks: DataFrame, tables: Sequence[HashMapLayout], folder: tuple[FileSystem, str]
) -> None:
    """Write ``tables``, one per order starting at 1, from the highest-order count blocks."""
    for order in range(len(tables), 0, -1):
        blocks = _store_order(blocks, tables[:order], folder)
    blocks.write.format("noop").mode("append").save()


def group_by_shard(rows: DataFrame, layout: HashMapLayout) -> GroupedData:
    """Group by shard, one task each. A null placeholder row ensures empty shards are written."""
    shard_ids = rows.sparkSession.range(layout.shards, numPartitions=1)
    padded_df = rows.unionByName(
        shard_ids.selectExpr("int(id) AS shard"), allowMissingColumns=True
    )
    return padded_df.repartitionById(layout.shards, "shard").groupBy("shard")


def _store_order(
    blocks: DataFrame, tables: Sequence[HashMapLayout], folder: tuple[FileSystem, str]
) -> DataFrame:
    """Write the last table in ``tables`` and return the count blocks for the next lower order."""
    order, layout = len(tables), tables[-1]

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_fields = order + layout.width
        rows = (row for batch in batches for row in batch.drop_null().to_pylist())
        hashes, counts = _aggregate_counts(
            (_decompress_counts(row, num_fields) for row in rows), order, num_fields
        )
        layout.write(folder, key[0].as_py(), hashes, counts[order:])
        if order > 1:
            *words, count = map(
                narrow, counts[: order + 1].compress(counts[order] > 0, axis=1)
            )
            zeros = np.zeros(len(count), dtype=bool)
            suffix_fields = [~zeros, zeros, zeros, zeros, zeros]
            prefix_fields = [zeros, count, count == 1, count == 2, count > 2]
            yield from partition_ngram_counts(words[1:], suffix_fields, tables[-2])
            yield from partition_ngram_counts(words[:-1], prefix_fields, tables[-2])

    return group_by_shard(blocks, layout).applyInArrow(write_shard, BLOCK_SCHEMA)


def _aggregate_counts(
    parts: Iterable[np.ndarray], order: int, num_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and summed counts. Memory scales with distinct n-grams, not input."""

    def merge_blocks(blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = [narrow(values) for values in np.hstack(blocks)]
        hashes = hash_columns(rows[:order])
        return _merge_adjacent_ngrams(
            hashes, rows[:order], rows[order:], np.argsort(hashes)
        )

    buffer = [np.empty((num_fields, 0), dtype=np.uint8)]
    num_pending = 0
    for part in parts:
        buffer.append(part)
        num_pending += part.shape[1]
        if num_pending > _NGRAMS_BEFORE_SUMMING + buffer[0].shape[1]:
            buffer = [narrow(merge_blocks(buffer)[1])]
            num_pending = 0
    return merge_blocks(buffer)


def _merge_adjacent_ngrams(
    hashes: np.ndarray,
    words: Sequence[np.ndarray],
    count_fields: Sequence[np.ndarray],
    sort_order: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Reorder the n-grams by ``sort_order`` and sum each run of duplicates into one column."""
    hashes = hashes.take(sort_order)
    starts = run_starts(hashes)
    counts = np.zeros((len(words) + len(count_fields), len(starts)), dtype=np.int64)
    for row, ids in zip(counts, words):
        row[:] = ids.take(sort_order[starts])
    for row, values in zip(counts[len(words) :], count_fields):
        if values.any():
            np.add.reduceat(values.take(sort_order).astype(np.int64), starts, out=row)
    return hashes[starts], counts


def _compress_counts(counts: np.ndarray) -> tuple[int, bytes]:
    """Compress a count matrix sorted by first word id, to about five bytes per trigram.

    Frequent words have small ids, so splitting values into byte planes improves compression.
    """
    values = narrow(counts)
    values[0, 1:] = np.diff(values[0])
    planes = b"".join(
        (values >> 8 * byte).astype(np.uint8) for byte in range(values.itemsize)
    )
    return values.itemsize, pa.compress(planes, "zstd", asbytes=True)


def _decompress_counts(row: dict, num_fields: int) -> np.ndarray:
    itemsize = row["value_bytes"]
    counts = np.zeros((num_fields, row["ngrams"]), dtype=f"u{itemsize}")
    planes = np.frombuffer(pa.decompress(row["block"], counts.nbytes, "zstd"), np.uint8)
    for byte, plane in enumerate(planes.reshape(itemsize, num_fields, -1)):
        counts |= plane.astype(counts.dtype) << 8 * byte
    counts[0] = counts[0].cumsum()
    return counts
