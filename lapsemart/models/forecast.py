"""Daily lapse volume forecasts, used for planning and for detecting incomplete loads."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    datediff,
    dayofmonth,
    explode,
    lit,
    sequence,
    sin,
)

from lapsemart.functions.dates import build_date_dimension, calendar_bounds, is_weekend
from lapsemart.models.fitting import clipped_exp, fit_linear_predictor
from lapsemart.operators.skew import skew_aware_join
from lapsemart.reports.star import join_calendar
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import read_tables
from lapsemart.tables import DIM_PRODUCTS, FCT_LAPSES

FORECAST_START_DATE = date(2026, 10, 1)


def _calendar_features(date_col: Column, start_date: date) -> list[Column]:
    """Build features for trend, annual seasonality, weekend dips and first-of-month peaks."""
    years = datediff(date_col, lit(start_date)) / 365.25
    phase = years * 2 * math.pi
    return [
        years,
        sin(phase),
        cos(phase),
        is_weekend(date_col),
        dayofmonth(date_col) == 1,
    ]


def forecast_daily_counts(
    daily_counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast each tier's ``count`` from history before ``first_day``; missing days count as 0.

    A single Poisson regression is fitted to the daily totals and allocated to tiers by their share
    of historical lapses. Pooling gives sparse tiers a pattern their own data could not support.
    """
    start_date, _ = calendar_bounds(daily_counts.sparkSession)
    is_history = col("full_date") < first_day
    history = daily_counts.filter(is_history)
    zero_counts = (
        build_date_dimension(daily_counts.sparkSession)
        .filter(is_history)
        .select("full_date", lit(0))
    )
    totals = (
        history.select("full_date", "count").union(zero_counts).groupBy("full_date")
    )
    # One row per calendar day, sorted so the order is independent of input partitioning.
    totals = materialize(
        totals.agg(F.sum("count").alias("count"))
        .repartition(1)
        .sortWithinPartitions("full_date")
    )
    (total_lapses,) = totals.agg(F.sum("count")).first()
    forecast_per_lapse = lit(0.0)
    if total_lapses:
        features = _calendar_features(col("full_date"), start_date)
        # The ridge penalty acts as a unit prior on each coefficient: it regularizes the trend
        # when lapses are sparse and weakens as their count grows.
        log_count = fit_linear_predictor(
            totals, features, col("count"), "poisson", ridge=1 / total_lapses
        )
        forecast_per_lapse = clipped_exp(log_count) / total_lapses

    tier_totals = history.groupBy("tier").agg(F.sum("count").alias("past_lapses"))
    forecast_dates = explode(sequence(lit(first_day), lit(last_day)))
    horizon = tier_totals.withColumn("full_date", forecast_dates).join(
        daily_counts, ["tier", "full_date"], "left"
    )
    return horizon.select(
        "tier",
        "full_date",
        coalesce("count", lit(0)).alias("actual_count"),
        (col("past_lapses") / (first_day - start_date).days).alias("baseline_count"),
        (col("past_lapses") * forecast_per_lapse).alias("forecast_count"),
    )


def lapse_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FORECAST_START_DATE,
    last_day: date | None = None,
) -> DataFrame:
    """Forecast daily lapse counts per product tier, with actuals and a historical mean baseline."""
    facts, products = read_tables(spark, data_dir, FCT_LAPSES, DIM_PRODUCTS)
    tiers = products.select("product_key", "tier").dropna()
    lapses = skew_aware_join(
        join_calendar(facts), tiers, ["product_key"], "inner", skew_of=facts
    )
    daily_counts = materialize(lapses.groupBy("tier", "full_date").count())
    return forecast_daily_counts(
        daily_counts, first_day, last_day or calendar_bounds(spark)[1]
    )
