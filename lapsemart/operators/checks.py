"""Data quality checks. Each count function returns one row with a ``rows_affected`` column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, lit, when

from lapsemart.operators.dedup import find_duplicate_keys


@dataclass(frozen=True)
class Check:
    """A check's name and messages; ``%s`` in ``failed`` is replaced by the affected row count."""

    name: str
    passed: str
    failed: str

    def result(self, count_df: DataFrame) -> DataFrame:
        """Build this check's log record from its affected row count."""
        rows_affected = col("rows_affected")
        failure_message = format_string(self.failed, rows_affected)
        return count_df.select(
            lit(self.name).alias("check_name"),
            check_status(rows_affected).alias("status"),
            rows_affected,
            when(rows_affected == 0, self.passed)
            .otherwise(failure_message)
            .alias("description"),
        )


def check_status(rows_affected: Column) -> Column:
    """Return PASS if no rows are affected, otherwise FAIL."""
    return when(rows_affected == 0, "PASS").otherwise("FAIL")


def count_nulls(df: DataFrame, column: str) -> DataFrame:
    """Count the rows where ``column`` is null."""
    return df.filter(col(column).isNull()).agg(count("*").alias("rows_affected"))


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the keys that occur more than once; each duplicated key is counted once."""
    return find_duplicate_keys(df, keys).agg(count("*").alias("rows_affected"))


def count_orphans(foreign_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Count the foreign keys that are null or not in ``parent_keys``. Both inputs have one column.

    Rows are pre-aggregated by key, so the join processes each key once.
    """
    key_counts = foreign_keys.toDF("key").groupBy("key").count()
    orphans = key_counts.join(parent_keys.toDF("key"), "key", "left_anti")
    return orphans.agg(coalesce(F.sum("count"), lit(0)).alias("rows_affected"))
