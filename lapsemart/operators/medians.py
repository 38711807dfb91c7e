"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, signum, sqrt, struct, when


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the ``median`` of a decimal column for each group with a non-null value.

    Null keys form their own groups. For an even number of values, the median is the mean of the
    middle two, rounded half away from zero to the column's scale. If the input is pre-aggregated
    by key and value, ``weight`` names its count column.

    Spark's built-in exact percentile holds a group's values in one task's memory. This instead
    buckets values by their square root, uses the bucket counts to locate the middle ranks, and
    ranks only the values in those buckets. For amounts of up to M cents, neither step gives a
    task more than about 4 * sqrt(M) rows per group, regardless of group size.
    """
    data_type = df.schema[value_col].dataType
    amount = col(value_col)
    bucket = signum(amount) * floor(
        sqrt(F.abs(amount).cast("double") * 10**data_type.scale)
    )
    values = df.filter(amount.isNotNull()).select(
        struct(*keys).alias("_group"),
        bucket.cast("bigint").alias("_bucket"),
        value_col,
        (col(weight) if weight else lit(1)).alias("_rows"),
    )

    group_window = Window.partitionBy("_group")
    lower_rank = expr("(_size + 1) div 2")
    upper_rank = expr("_size div 2 + 1")
    middle_buckets = (
        values.groupBy("_group", "_bucket")
        .agg(F.sum("_rows").alias("_bucket_rows"))
        .withColumn(
            "_through", F.sum("_bucket_rows").over(group_window.orderBy("_bucket"))
        )
        .withColumn("_size", F.max("_through").over(group_window))
        .withColumn("_before", col("_through") - col("_bucket_rows"))
        .filter((col("_through") >= lower_rank) & (col("_before") < upper_rank))
    )

    if not weight:
        values = values.groupBy("_group", "_bucket", value_col).agg(
            F.sum("_rows").alias("_rows")
        )
    rank_window = group_window.orderBy(value_col)
    ranked_df = values.join(middle_buckets, ["_group", "_bucket"]).withColumn(
        "_rank", F.min("_before").over(rank_window) + F.sum("_rows").over(rank_window)
    )
    lower = F.min(when(col("_rank") >= lower_rank, amount))
    upper = F.min(when(col("_rank") >= upper_rank, amount))
    medians = ranked_df.groupBy("_group").agg(
        ((lower + upper) / 2).cast(data_type).alias("median")
    )
    return medians.select("_group.*", "median")
