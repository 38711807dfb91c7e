"""Consecutive global row numbers without moving all data to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lapsemart.sources.scratch import materialize


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number when sorted by ``order``.

    Rows are range-partitioned, then sorted and numbered in parallel; only one summary row per
    partition is collected. The sorted rows are materialized first to keep numbers stable on retry.
    If only identical rows tie in ``order``, the result is independent of input partitioning.
    """
    return number_sorted_rows(range_partition_and_sort(df, order), output_col)


def range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], max_partitions: int = 0
) -> DataFrame:
    """Sort ``df`` globally by ``order``, using at most ``max_partitions`` partitions if set."""
    # Break ties on the input partition ID so heavily duplicated rows span many partitions.
    return (
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(
            *[max_partitions] if max_partitions else [], *order, "_input"
        )
        .sortWithinPartitions(*order)
        .drop("_input")
    )


def number_sorted_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Add row numbers to the output of ``range_partition_and_sort``; see ``number_rows``."""
    position_cols = {
        "_range": spark_partition_id(),
        "_counter": monotonically_increasing_id(),
    }
    indexed_df = materialize(df.withColumns(position_cols))
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_counter"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_counter, row_count in partition_stats:
        offsets[partition_id] = next_number - first_counter
        next_number += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return indexed_df.select(*df.columns, (col("_counter") + offset).alias(output_col))


def max_id_subquery(df: DataFrame, id_col: str) -> Column:
    """Return a scalar subquery for the maximum of ``id_col``, or 0 if ``df`` is empty."""
    return df.agg(coalesce(F.max(id_col), lit(0))).scalar()
