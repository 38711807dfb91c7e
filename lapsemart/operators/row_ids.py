"""Unique, deterministic, non-consecutive row IDs without a global sort or materialization.

Rows are hashed into a fixed set of groups per month and numbered within each group. An ID encodes
the group and the row number. The groups are fixed, but the task count scales with the input size.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_MONTHS, _BUCKETS = 251, 1 << 14
_NUM_ID_GROUPS = _MONTHS * _BUCKETS

# Salt each month across one task per this many input bytes, in case one month holds most of them.
_BYTES_PER_SLICE = 256 << 20

# Duplicates are shuffled as one row per chunk of this many copies; each chunk is hashed separately.
_COPIES_PER_LOT = 10_000


def with_row_ids(
    distinct_df: DataFrame, count: str, name: str, month: Column, input_bytes: int
) -> DataFrame:
    """Repeat each distinct row ``count`` times and assign every copy a positive ID.

    IDs depend only on row values, not on row order or partitioning. Each output partition holds
    few months, so the result can be written partitioned by month without another shuffle.
    """
    value_cols = [column for column in distinct_df.columns if column != count]
    counts_df = distinct_df.select(*value_cols, col(count).alias("_count"))
    chunk_starts = sequence(lit(0), col("_count") - 1, lit(_COPIES_PER_LOT))
    chunks = counts_df.withColumn("_start", explode(chunk_starts))
    chunk_size = least(col("_count") - col("_start"), lit(_COPIES_PER_LOT))
    ids = sequence(
        "_id", col("_id") + (chunk_size - 1) * _NUM_ID_GROUPS, lit(_NUM_ID_GROUPS)
    )
    numbered_df = _with_first_ids(chunks, chunk_size, month, input_bytes)
    return numbered_df.select(*value_cols, explode(ids).alias(name))


def fill_row_ids(
    rows: DataFrame, name: str, above: Column, month: Column, input_bytes: int
) -> DataFrame:
    """Fill null IDs in distinct rows with IDs greater than ``above``; see ``with_row_ids``."""
    numbered_df = _with_first_ids(rows, isnull(name).cast("int"), month, input_bytes)
    return numbered_df.withColumn(name, coalesce(name, above + col("_id"))).select(
        *rows.columns
    )


def _with_first_ids(
    rows: DataFrame, num_ids: Column, month: Column, input_bytes: int
) -> DataFrame:
    """Add ``_id``, the first of each distinct row's ``num_ids`` IDs, ``_NUM_ID_GROUPS`` apart."""
    num_slices = min(_BUCKETS, max(1, ceil(input_bytes / _BYTES_PER_SLICE)))
    bucket = pmod(xxhash64(*rows.columns), _BUCKETS)
    group_cols = {
        "_month": coalesce(pmod(month, _MONTHS), lit(0)),
        "_slice": bucket % num_slices,
        "_bucket": bucket,
    }
    # Recomputing the group columns after the shuffle is cheaper than shuffling them.
    partitioned_df = rows.repartition(
        group_cols["_month"], group_cols["_slice"]
    ).withColumns(group_cols)
    window = Window.partitionBy("_month", "_slice", "_bucket").orderBy(*rows.columns)
    offset = (
        F.sum(num_ids).over(window.rowsBetween(Window.unboundedPreceding, 0)) - num_ids
    )
    first_id = offset * _NUM_ID_GROUPS + col("_month") * _BUCKETS + col("_bucket") + 1
    return partitioned_df.withColumn("_id", first_id)
