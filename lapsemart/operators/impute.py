"""Group median imputation of missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from lapsemart.operators.medians import compute_exact_medians
from lapsemart.operators.skew import skew_aware_join
from lapsemart.sources.scratch import materialize


def observed_value(value_col: str, flag_col: str) -> Column:
    """Return ``value_col``, or null where ``flag_col`` marks it as previously imputed."""
    return when(~col(flag_col).eqNullSafe(True), col(value_col))


def compute_group_fill_values(
    df: DataFrame, group_col: str, value: Column, min_known: int
) -> DataFrame:
    """Return one row per group, including the null group, with the ``fill_value`` to impute.

    Non-null groups with at least ``min_known`` values use their ``group_median`` and are flagged
    with ``fills_itself``; the rest fall back to the ``overall_median``. ``known_count`` and
    ``missing_count`` count the group's non-null and null values.
    """
    # Emit each value for both its group and the overall scope, so one pass computes both.
    scopes = array(
        struct(lit(False).alias("overall"), col(group_col).alias("group")),
        struct(lit(True).alias("overall"), lit(None).alias("group")),
    )
    values = df.select(explode(scopes).alias("scope"), value.alias("value"))
    counts = values.groupBy("scope").agg(
        count("value").alias("known_count"),
        count_if(isnull("value")).alias("missing_count"),
    )
    summary = materialize(
        counts.join(compute_exact_medians(values, ["scope"], "value"), "scope", "left")
    )

    overall_median = summary.filter("scope.overall").select("median").scalar()
    use_group_median = col("scope.group").isNotNull() & (
        col("known_count") >= max(min_known, 1)
    )
    return summary.filter("NOT scope.overall").select(
        col("scope.group").alias(group_col),
        "known_count",
        "missing_count",
        col("median").alias("group_median"),
        overall_median.alias("overall_median"),
        use_group_median.alias("fills_itself"),
        when(use_group_median, col("median"))
        .otherwise(overall_median)
        .alias("fill_value"),
    )


def impute_group_median(
    df: DataFrame, value_col: str, group_col: str, flag_col: str, min_known: int
) -> DataFrame:
    """Impute missing values using ``compute_group_fill_values`` and set ``flag_col`` on those rows.

    Previously imputed values are recomputed and never treated as observed, so this is idempotent.
    If there are no observed values at all, the flag is set and the value stays null.
    """
    observed = observed_value(value_col, flag_col)
    fill_values = compute_group_fill_values(df, group_col, observed, min_known).select(
        group_col, "fill_value"
    )
    imputed_cols = {
        value_col: coalesce(observed, "fill_value"),
        flag_col: when(observed.isNull(), True).otherwise(col(flag_col)),
    }
    return (
        skew_aware_join(df, fill_values, [group_col], match_nulls=True)
        .withColumns(imputed_cols)
        .drop("fill_value")
    )
