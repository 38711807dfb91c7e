"""Approximate reports using mergeable sketches: scan once, shuffle only fixed-size summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    lpad,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from lapsemart.functions.text import normalize_code
from lapsemart.plans.cleaning import observed_income
from lapsemart.reports.star import join_calendar
from lapsemart.sources.warehouse import open_warehouse, read_table
from lapsemart.tables import DIM_CLIENTS, FCT_LAPSES, MONTHLY_SKETCHES, RAW_LAPSES

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2**15 HyperLogLog registers give a standard error of 0.6%.
HLL_BITS = 15

# Partial sketches are first merged in this many groups, so that no single task receives them all.
_MERGE_GROUPS = 512


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate observed income quartiles per province and nationally, within 0.1% rank error."""
    observed = read_table(spark, data_dir, DIM_CLIENTS).filter(
        observed_income().isNotNull()
    )
    stats = observed.rollup("province").agg(
        when(grouping("province") == 1, "NATIONAL")
        .otherwise("PROVINCE")
        .alias("scope"),
        count("*").alias("known_count"),
        percentile_approx("income", [*_QUARTILES.values()], QUANTILE_ACCURACY).alias(
            "quartiles"
        ),
    )
    quartiles = (col("quartiles")[i].alias(name) for i, name in enumerate(_QUARTILES))
    return stats.select("scope", "province", "known_count", *quartiles)


def build_monthly_sketches(facts: DataFrame) -> DataFrame:
    """Return the fact count and HLL sketches of clients and policies for each calendar month."""
    # The sketch ignores empty strings, which are valid policy IDs, so hash the ID first.
    policy_hash = when(isnotnull("policy_id"), xxhash64("policy_id"))
    by_month = join_calendar(facts).groupBy("year", "month_number")
    return by_month.agg(
        count("*").alias("lapse_count"),
        hll_sketch_agg("client_key", HLL_BITS).alias("clients"),
        hll_sketch_agg(policy_hash, HLL_BITS).alias("policies"),
    )


def estimate_distinct_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct count estimates for each month, each year and ALL."""

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col))

    month = format_string(
        "%s-%s", "year", lpad(col("month_number").cast("string"), 2, "0")
    )
    periods = array(month, col("year").cast("string"), lit("ALL"))
    period_sketches = sketches.withColumn("period", explode(periods))
    return period_sketches.groupBy("period").agg(
        F.sum("lapse_count").alias("lapse_count"),
        estimate_distinct("clients").alias("approx_clients"),
        estimate_distinct("policies").alias("approx_policies"),
    )


def approx_distinct_lapsed_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct clients and policies with lapses per month, per year and overall.

    The monthly sketches are stored, and the longer periods are computed from them alone.
    """
    with open_warehouse(spark, data_dir, warehouse_dir).load() as load:
        load.replace(
            MONTHLY_SKETCHES,
            build_monthly_sketches(read_table(spark, data_dir, FCT_LAPSES)),
        )
    return estimate_distinct_counts_by_period(load.read(MONTHLY_SKETCHES))


def approx_heavy_lapse_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter client and product keys in the raw lapse feed.

    Every key with more than ``share`` of the rows is listed, and none with less than half of that.
    """
    # A sketch that tracks k items has a count error of at most 3.5 / k of the total rows.
    max_error = share / 4
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(2 / share)

    def build_sketch(key: Column) -> Column:
        return call_function("approx_top_k_accumulate", key, lit(max_items_tracked))

    lapses = read_table(spark, data_dir, RAW_LAPSES)
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_keys = (
        lapses.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            count("*").alias("rows"),
            build_sketch(col("client_id")).alias("client"),
            build_sketch(normalize_code("product_code")).alias("product"),
        )
        .unpivot("rows", ["client", "product"], "key_type", "sketch")
        .groupBy("key_type")
        .agg(
            call_function("approx_top_k_estimate", merged, lit(top_k)).alias("keys"),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            "key_type", inline("keys").alias("key_value", "approx_count"), "total_rows"
        )
    )
    is_heavy_hitter = col("approx_count") > col("total_rows") * (share - max_error)
    return top_keys.filter(isnotnull("key_value") & is_heavy_hitter)
