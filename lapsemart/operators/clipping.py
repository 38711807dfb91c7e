"""Iterative sigma clipping within groups."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sqrt,
    struct,
)

from lapsemart.operators.skew import skew_aware_join
from lapsemart.sources.scratch import materialize, materialize_with_count

# Prevents floating-point error from removing a value that lies exactly on a bound.
_TOLERANCE = 1 + 1e-10


def clip_outliers(
    df: DataFrame, group_col: str, value: Column, num_stddevs: float, min_rows: int
) -> DataFrame:
    """Add ``removed_in_round``: the iteration that flags a row as an outlier, or null if none does.

    In every group with at least ``min_rows`` rows left, each iteration removes values strictly
    more than ``num_stddevs`` population standard deviations from the mean of the remaining values.
    This repeats until nothing is removed.

    A group's remaining values always form an interval, so rows are pre-aggregated by value once
    and each iteration only tightens the bounds of the groups that have not converged.
    """
    keyed_df = df.withColumns({"_group": struct(group_col), "_value": value})
    value_counts = materialize(keyed_df.groupBy("_group", "_value").count())
    bounds = value_counts.groupBy("_group").agg(
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        _weighted_mean(col("_value")).alias("centre"),
    )
    bounds_history = []
    for iteration in count(1):
        inliers = skew_aware_join(value_counts, bounds, ["_group"], "inner").filter(
            "_value BETWEEN low AND high"
        )
        bounds, num_tightened = materialize_with_count(
            _tighten_bounds(inliers, num_stddevs, min_rows)
        )
        bounds_history.append(bounds.withColumn("number", lit(iteration)))
        if not num_tightened:
            break

    all_bounds = collect_list(struct("number", "low", "high")).alias("_fences")
    bounds_by_group = (
        reduce(DataFrame.union, bounds_history).groupBy("_group").agg(all_bounds)
    )
    violated_bounds = F.filter(
        "_fences", lambda bound: ~col("_value").between(bound.low, bound.high)
    )
    return skew_aware_join(keyed_df, bounds_by_group, ["_group"]).select(
        *df.columns, array_min(violated_bounds)["number"].alias("removed_in_round")
    )


def _tighten_bounds(inliers: DataFrame, num_stddevs: float, min_rows: int) -> DataFrame:
    """Return updated bounds for the groups that have outliers in this iteration."""
    # Compute moments about the previous mean to avoid catastrophic cancellation.
    offset = col("_value") - col("centre")
    mean_offset = _weighted_mean(offset)
    stddev = sqrt(
        greatest(_weighted_mean(offset * offset) - mean_offset * mean_offset, lit(0.0))
    )
    group_stats = inliers.groupBy("_group").agg(
        F.sum("count").alias("size"),
        F.min("_value").alias("least"),
        F.max("_value").alias("greatest"),
        (F.min("centre") + mean_offset).alias("centre"),
        (stddev * num_stddevs * _TOLERANCE).alias("reach"),
    )
    lower_bound = greatest("least", col("centre") - col("reach"))
    upper_bound = least("greatest", col("centre") + col("reach"))
    is_eligible = (col("size") >= min_rows) & (col("least") < col("greatest"))
    has_outliers = (lower_bound > col("least")) | (upper_bound < col("greatest"))
    return group_stats.filter(is_eligible & has_outliers).select(
        "_group", lower_bound.alias("low"), upper_bound.alias("high"), "centre"
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("count")) / F.sum("count")
