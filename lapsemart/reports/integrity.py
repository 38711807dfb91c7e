"""Data integrity reports: rows missing from the analytical view, late arrivals and failed checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from lapsemart.functions.dates import build_date_dimension, in_calendar, utc_day
from lapsemart.functions.money import total
from lapsemart.operators.sequences import look_back
from lapsemart.operators.skew import skew_aware_join
from lapsemart.plans.facts import lapse_month, resolve_keys
from lapsemart.reports.star import StarSchema
from lapsemart.sources.warehouse import read_table, read_tables
from lapsemart.tables import DIM_CLIENTS, DIM_PRODUCTS, QUALITY_LOG, RAW_LAPSES

# A lapse that arrives more than this many days after its date is late.
LATE_AFTER_DAYS = 7


def arrival_delay_days() -> Column:
    """Return the number of days from the lapse date to the UTC date it was received."""
    return datediff(utc_day("received_at"), "lapse_date")


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts failing any of the three foreign key checks: exactly those the view excludes."""
    facts, clients, products = StarSchema.read(spark, data_dir)
    dimension_keys = {
        "missing_client": clients.select("client_key"),
        "missing_product": products.select("product_key"),
        "invalid_date": build_date_dimension(spark).select(
            col("date_key").alias("lapse_date_key")
        ),
    }
    df = facts.select(
        "lapse_id",
        "policy_id",
        "client_key",
        "product_key",
        "lapse_date_key",
        "premium_amount",
    )
    for flag, keys in dimension_keys.items():
        df = skew_aware_join(
            df, keys.withColumn(flag, lit(False)), keys.columns, skew_of=facts
        )
    return df.fillna(True, list(dimension_keys)).filter(greatest(*dimension_keys))


def reconcile_source_to_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly source row counts and premiums to the view, with reasons for exclusions.

    A row that fails several checks is counted under the first of date, client and product, so
    the totals match the source.
    """
    lapses = resolve_keys(
        *read_tables(spark, data_dir, RAW_LAPSES, DIM_CLIENTS, DIM_PRODUCTS)
    )
    outcome = (
        when(~in_calendar(spark, "lapse_date"), "INVALID_DATE")
        .when(isnull("client_key"), "NO_CLIENT")
        .when(isnull("product_key"), "NO_PRODUCT")
        .otherwise("IN_VIEW")
    )
    outcome_totals = lapses.groupBy(lapse_month(), outcome.alias("outcome")).agg(
        count("*").alias("row_count"), total("premium_amount").alias("premium_total")
    )
    monthly_row_count = F.sum("row_count").over(Window.partitionBy("lapse_month"))
    return outcome_totals.withColumn("row_share", col("row_count") / monthly_row_count)


def lapse_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays in days per lapse month, to show when its figures are reliable.

    The median and 95th percentile are exact. They are computed from a histogram of delays, so
    the window holds one row per distinct delay rather than one per lapse.
    """
    lapses = read_table(spark, data_dir, RAW_LAPSES).filter(
        in_calendar(spark, "lapse_date")
    )
    month_window = Window.partitionBy("lapse_month")
    histogram = (
        lapses.groupBy(lapse_month(), arrival_delay_days().alias("delay"))
        .count()
        .withColumn("size", F.sum("count").over(month_window))
        .withColumn("through", F.sum("count").over(month_window.orderBy("delay")))
    )
    delay = col("delay")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def min_delay_where(condition_sql: str) -> Column:
        return F.min(when(expr(condition_sql), delay))

    median = (
        min_delay_where("2 * through >= size") + min_delay_where("2 * through > size")
    ) / 2
    return histogram.groupBy("lapse_month").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(delay < 0).alias("early_count"),
        count_rows_where(delay > LATE_AFTER_DAYS).alias("late_count"),
        median.alias("median_delay"),
        min_delay_where("100 * through >= 95 * size").alias("p95_delay"),
        F.max(delay).alias("max_delay"),
    )


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the quality log into incidents, with start time, peak rows affected and recovery time.

    An incident is a run of consecutive failures of one check; open ones have no ``recovered_at``.
    """
    log = read_table(spark, data_dir, QUALITY_LOG).drop("description")
    failed = col("status") == "FAIL"
    passed = (~failed).cast("int")
    check_runs = look_back(
        log, ["check_name"], ["check_timestamp", "check_id"], running={"passes": passed}
    )

    # Gaps and islands: an incident's failures and its closing pass share a count of prior passes.
    timestamp = col("check_timestamp")
    first_failure = F.min(when(failed, struct(timestamp, "check_id")))
    incidents = check_runs.groupBy(
        "check_name", (col("passes") - passed).alias("incident")
    ).agg(
        first_failure["check_id"].alias("first_check_id"),
        first_failure["check_timestamp"].alias("started_at"),
        F.max(when(failed, timestamp)).alias("last_failed_at"),
        count_if(failed).alias("failed_runs"),
        F.max(when(failed, col("rows_affected"))).alias("peak_rows_affected"),
        F.max(when(~failed, timestamp)).alias("recovered_at"),
    )
    return incidents.filter("failed_runs > 0").drop("incident")
