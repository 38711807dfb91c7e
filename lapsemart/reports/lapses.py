"""Lapse counts and premiums by time, province and product.

All reports count the rows of the analytical view, regardless of status. Provinces and tiers are
grouped as stored, with null as its own group. A missing premium counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    grouping_id,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from lapsemart.functions.dates import calendar_bounds, is_weekend
from lapsemart.functions.money import zero_if_null, total
from lapsemart.operators.medians import compute_exact_medians
from lapsemart.operators.skew import skew_aware_join
from lapsemart.plans.cleaning import observed_income
from lapsemart.reports.star import StarSchema, lapse_totals
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import open_warehouse
from lapsemart.tables import MONTHLY_LAPSE_MART


def monthly_lapse_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the data mart of lapses per month, province and tier.

    Includes lapse and premium totals, exact distinct client and policy counts, and counts of lapses
    on weekends, for inactive products, and for clients with a missing or imputed income.
    """
    lapses = StarSchema.read(spark, data_dir).lapses(
        client=["province", "income", "income_imputed"], product=["tier", "is_active"]
    )
    mart = lapses.groupBy("year", "month_number", "province", "tier").agg(
        *lapse_totals(),
        count_distinct("client_key").alias("client_count"),
        count_distinct("policy_id").alias("policy_count"),
        count_if("is_weekend").alias("weekend_count"),
        count_if(~col("is_active")).alias("inactive_count"),
        count_if(observed_income().isNull()).alias("unknown_income_count"),
    )
    with open_warehouse(spark, data_dir, warehouse_dir).load() as load:
        load.replace(MONTHLY_LAPSE_MART, mart)
    return load.read(MONTHLY_LAPSE_MART)


def lapse_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lapses, distinct clients and premiums over a cube of year, province and tier.

    ``total_level`` is the grouping id: it adds 4, 2 and 1 when year, province and tier are rolled
    up, which distinguishes a subtotal from a group whose stored value is null.
    """
    star = StarSchema.read(spark, data_dir)
    lapses = star.product_lapses("tier")
    client_totals = lapses.groupBy("client_key", "year", "tier").agg(*lapse_totals())
    with_province = client_totals.join(star.clients, "client_key")
    totals = with_province.cube("year", "province", "tier").agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("lapse_count").alias("lapse_count"),
        count_distinct("client_key").alias("client_count"),
        total("premium_total").alias("premium_total"),
    )
    return totals.select(
        "total_level",
        "year",
        "province",
        "tier",
        "lapse_count",
        "client_count",
        "premium_total",
    )


def product_lapse_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's lapse totals, exact median premium, and share and rank in its tier.

    Inactive products and those without lapses are included. Equal counts share a rank.
    """
    star = StarSchema.read(spark, data_dir)
    premiums = materialize(
        star.lapses().groupBy("product_key", "premium_amount").count()
    )
    totals = premiums.groupBy("product_key").agg(
        F.sum("count").alias("lapse_count"),
        F.sum(col("premium_amount") * col("count")).alias("premium_total"),
    )
    medians = compute_exact_medians(
        premiums, ["product_key"], "premium_amount", weight="count"
    )
    products = star.products.join(totals, "product_key", "left").select(
        "product_key",
        "product_code",
        "tier",
        "is_active",
        coalesce("lapse_count", lit(0)).alias("lapse_count"),
        zero_if_null("premium_total").alias("premium_total"),
    )

    # Rank distinct counts to keep the window small: N lapses yield fewer than sqrt(2N) + 1 of them.
    tier_window = Window.partitionBy("tier")
    num_ranked_above = F.sum("count").over(
        tier_window.orderBy(desc("lapse_count"))
    ) - col("count")
    tier_lapses = F.sum(col("lapse_count") * col("count")).over(tier_window)
    histogram = products.groupBy("tier", "lapse_count").count()
    tier_ranks = histogram.select(
        "tier",
        "lapse_count",
        try_divide("lapse_count", tier_lapses).alias("tier_share"),
        (num_ranked_above + 1).alias("tier_rank"),
    )
    products_with_median = products.join(
        medians.withColumnRenamed("median", "median_premium"), "product_key", "left"
    )
    return skew_aware_join(
        products_with_median,
        materialize(tier_ranks),
        ["tier", "lapse_count"],
        match_nulls=True,
        skew_of=products,
    )


def daily_lapse_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily series per province, with a 28-day rolling mean count and YTD premium."""
    lapses = StarSchema.read(spark, data_dir).lapses(client=["province"])
    daily_totals = lapses.groupBy("province", "full_date").agg(*lapse_totals())

    # From here on a province has at most one row per calendar day. To fill gaps, each row is
    # exploded over the missing days up to the next row; the first also covers the days before it.
    first_day, last_day = calendar_bounds(spark)
    date_window = Window.partitionBy("province").orderBy("full_date")
    span_start = when(row_number().over(date_window) == 1, first_day).otherwise(
        col("full_date")
    )
    span_end = coalesce(date_sub(lead("full_date").over(date_window), 1), lit(last_day))
    spans = daily_totals.select("*", span_start.alias("first"), span_end.alias("last"))
    has_lapses = col("day") == col("full_date")
    series = spans.withColumn("day", explode(sequence("first", "last"))).select(
        "province",
        col("day").alias("full_date"),
        is_weekend("day").alias("is_weekend"),
        when(has_lapses, col("lapse_count")).otherwise(0).alias("lapse_count"),
        zero_if_null(when(has_lapses, col("premium_total"))).alias("premium_total"),
    )
    ytd_window = Window.partitionBy("province", year("full_date")).orderBy("full_date")
    return series.select(
        "*",
        avg("lapse_count").over(date_window.rowsBetween(-27, 0)).alias("avg_count_28d"),
        zero_if_null(F.sum("premium_total").over(ytd_window)).alias("premium_ytd"),
    )


def lapse_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly lapses with the same month of the prior year.

    A month is included if it has lapses in either year. Growth is null without prior-year lapses.
    """
    lapses = StarSchema.read(spark, data_dir).lapses(product=["product_code"])
    monthly_totals = lapses.groupBy("product_code", "year", "month_number").agg(
        *lapse_totals()
    )
    first_day, last_day = calendar_bounds(spark)

    # Emit each month twice, for its own year and for the next, to avoid a self-join.
    is_prior = col("years_on") == 1
    comparison = (
        monthly_totals.withColumn("years_on", explode(lit([0, 1])))
        .withColumn("year", (col("year") + col("years_on")).cast("smallint"))
        .filter(col("year").between(first_day.year + 1, last_day.year))
        .groupBy("product_code", "year", "month_number")
        .agg(
            F.sum(when(~is_prior, col("lapse_count")).otherwise(0)).alias(
                "lapse_count"
            ),
            total(when(~is_prior, col("premium_total"))).alias("premium_total"),
            F.sum(when(is_prior, col("lapse_count")).otherwise(0)).alias("prior_count"),
            total(when(is_prior, col("premium_total"))).alias("prior_premium"),
        )
    )
    growth = try_divide(col("lapse_count") - col("prior_count"), "prior_count")
    return comparison.withColumn("count_growth", growth)
