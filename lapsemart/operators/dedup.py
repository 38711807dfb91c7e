"""Deduplication by key.

These operators use aggregations rather than windows: partial aggregation reduces each key to one
row per task before the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key; nulls sort lowest.

    ``aggregates`` are computed over all rows of the key and appended as extra columns.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = F.max(struct(*order_cols, *other_cols)).alias("_latest")
    deduplicated_df = df.groupBy(*keys).agg(
        latest, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return deduplicated_df.select(*keys, "_latest.*", *aggregates).select(
        *df.columns, *aggregates
    )


def find_superseded_rows(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the rows that ``get_latest_per_key`` drops. ``order_col`` must be unique in ``df``.

    The anti join uses that unique column as its join key, so it is unaffected by skew in ``keys``.
    """
    latest_df = (
        df.groupBy(*keys).agg(F.max(order_col).alias("_survivor")).select("_survivor")
    )
    return df.join(latest_df, col(order_col) == col("_survivor"), "left_anti")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")
