"""Date helpers for the warehouse calendar, independent of the session time zone and locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    pmod,
    rpad,
    unix_micros,
    weekday,
    when,
    year,
)

# Session config keys and defaults for the date range shared by loads, views, checks and reports.
FIRST_DAY_SETTING = "spark.lapsemart.firstDay"
FIRST_DAY = "2024-01-01"
LAST_DAY_SETTING = "spark.lapsemart.lastDay"
LAST_DAY = "2026-12-31"

_MICROS_PER_DAY = 86_400_000_000


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return (
        year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + dayofmonth(date_col)
    )


def month_key(key: Column) -> Column:
    """Convert a date key to yyyymm, or null if its year or month is invalid."""
    month = floor(key / 100)
    return when(
        month.between(101, 9999_12) & (month % 100).between(1, 12), month.cast("int")
    )


def calendar_bounds(spark: SparkSession) -> tuple[date, date]:
    """Return the first and last dates of the warehouse calendar."""
    first_day = spark.conf.get(FIRST_DAY_SETTING, FIRST_DAY)
    last_day = spark.conf.get(LAST_DAY_SETTING, LAST_DAY)
    return date.fromisoformat(first_day), date.fromisoformat(last_day)


def in_calendar(spark: SparkSession, date_col: str) -> Column:
    """Return whether the date is within the warehouse calendar. The result is never null."""
    return col(date_col).isNotNull() & col(date_col).between(*calendar_bounds(spark))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date_col).isin(5, 6)


def build_date_dimension(
    spark: SparkSession,
    first_day: date | None = None,
    last_day: date | None = None,
    pad: bool = True,
) -> DataFrame:
    """Build the date dimension, one row per day. ``pad`` right-pads month names to 9 characters."""
    default_first_day, default_last_day = calendar_bounds(spark)
    first_day = first_day or default_first_day
    last_day = last_day or default_last_day
    if first_day > last_day:
        raise ValueError(
            f"The first day, {first_day}, is after the last day, {last_day}"
        )
    offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(first_day), col("id").cast("int")).alias("full_date")
    )
    month_name = date_format("full_date", "MMMM")
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").cast("smallint").alias("year"),
        F.month("full_date").cast("smallint").alias("month_number"),
        (rpad(month_name, 9, " ") if pad else month_name).alias("month_name"),
        is_weekend("full_date").alias("is_weekend"),
    )
