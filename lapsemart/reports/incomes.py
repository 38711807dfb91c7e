"""Client income reports by province: medians, imputation impact and outliers.

An income is observed (known) if it is neither null nor previously imputed. Provinces are not
normalized, and null forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    log,
    stddev_pop,
    when,
)

from lapsemart.operators.clipping import clip_outliers
from lapsemart.operators.impute import compute_group_fill_values
from lapsemart.plans.cleaning import (
    MIN_OBSERVED_INCOMES,
    observed_income,
    with_imputed_incomes,
)
from lapsemart.sources.warehouse import read_table
from lapsemart.tables import DIM_CLIENTS


def province_income_medians(
    spark: SparkSession, data_dir: str, *, min_known: int = MIN_OBSERVED_INCOMES
) -> DataFrame:
    """Compute exact province and national median incomes, and each province's imputation value."""
    clients = read_table(spark, data_dir, DIM_CLIENTS)
    return compute_group_fill_values(
        clients, "province", observed_income(), min_known
    ).select(
        "province",
        "known_count",
        "missing_count",
        col("group_median").alias("province_median"),
        col("overall_median").alias("national_median"),
        when(col("fills_itself"), "PROVINCE")
        .otherwise("NATIONAL")
        .alias("fill_source"),
        "fill_value",
    )


def imputation_impact(
    spark: SparkSession, data_dir: str, *, min_known: int = MIN_OBSERVED_INCOMES
) -> DataFrame:
    """Compare each province's income mean and standard deviation before and after imputation."""
    imputed_clients = with_imputed_incomes(
        read_table(spark, data_dir, DIM_CLIENTS), min_known
    )
    income_before = observed_income().cast("double")
    income_after = col("income").cast("double")
    imputed_count = count_if(income_before.isNull())
    return imputed_clients.groupBy("province").agg(
        count("*").alias("client_count"),
        imputed_count.alias("imputed_count"),
        (imputed_count / count("*")).alias("imputed_share"),
        avg(income_before).alias("mean_before"),
        stddev_pop(income_before).alias("stddev_before"),
        avg(income_after).alias("mean_after"),
        stddev_pop(income_after).alias("stddev_after"),
    )


def income_outlier_clipping(
    spark: SparkSession,
    data_dir: str,
    *,
    deviations: float = 3.0,
    min_clients: int = 30,
) -> DataFrame:
    """Flag income outliers in each province by iterative sigma clipping.

    Only observed incomes above 0 are included. They are compared on a log scale, as incomes are
    roughly log-normal. Clipping stops for a province once fewer than ``min_clients`` remain.
    """
    clients = read_table(spark, data_dir, DIM_CLIENTS).filter(observed_income() > 0)
    incomes = clients.select("client_key", "province", "income")
    clipped = clip_outliers(incomes, "province", log("income"), deviations, min_clients)
    is_outlier = isnotnull("removed_in_round").alias("is_outlier")
    return clipped.select(*incomes.columns, is_outlier, "removed_in_round")
