"""Skew-aware ordered window functions that spread a hot key's rows across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from lapsemart.operators.skew import hot_key_filter
from lapsemart.sources.scratch import materialize


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Add lag and running total columns per key in ascending ``order``, which must have no ties.

    Each entry of ``previous`` adds its expression's value from the preceding row.
    Each entry of ``running`` adds the sum of a non-null expression up to and including the row.

    Non-skewed keys use a single window. Hot keys are range-partitioned and processed in parallel.
    ``skew_of`` is a cheaper DataFrame with the same keys as ``rows``, used to detect hot keys.
    """
    previous, running = previous or {}, running or {}
    window = Window.partitionBy(*keys).orderBy(*order)
    is_hot = hot_key_filter(skew_of or rows, keys)
    if is_hot is None:
        return _apply_window(rows, window, previous, running)
    return _apply_window(rows.filter(~is_hot), window, previous, running).unionByName(
        _apply_window_by_range(rows.filter(is_hot), keys, order, previous, running)
    )


def _apply_window(
    rows: DataFrame,
    window: WindowSpec,
    previous: Mapping[str, Column],
    running: Mapping[str, Column],
) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "*",
        *(lag(value).over(window).alias(name) for name, value in previous.items()),
        *(
            F.sum(amount).over(cumulative_window).alias(name)
            for name, amount in running.items()
        ),
    )


def _apply_window_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, Column],
    running: Mapping[str, Column],
) -> DataFrame:
    """Apply the window per range partition, then carry over values from the key's prior ranges."""
    range_key = struct(struct(*keys).alias("key"), spark_partition_id().alias("range"))
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn("_piece", range_key)
    )

    range_summaries = partitioned_df.groupBy("_piece").agg(
        *(
            max_by(value, struct(*order)).alias(name)
            for name, value in previous.items()
        ),
        *(F.sum(amount).alias(name) for name, amount in running.items()),
    )
    key_window = Window.partitionBy("_piece.key").orderBy("_piece.range")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *(lag(name).over(key_window).alias(name) for name in previous),
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in running
        ),
    )
    carryover_df = range_summaries.select("_piece", carryover.alias("_start"))

    # The join needs no extra shuffle because the window already partitioned the rows by _piece.
    local_window = Window.partitionBy("_piece").orderBy(*order)
    windowed_df = _apply_window(
        partitioned_df, local_window, {**previous, "_follows": lit(True)}, running
    )
    initial_values = col("_start")
    return windowed_df.join(carryover_df, "_piece").select(
        *rows.columns,
        *(
            when(col("_follows"), col(name)).otherwise(initial_values[name]).alias(name)
            for name in previous
        ),
        *(
            (col(name) + initial_values[name])
            .cast(windowed_df.schema[name].dataType)
            .alias(name)
            for name in running
        ),
    )
