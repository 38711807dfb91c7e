"""Change detection, upserts and surrogate keys for merging a batch into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from lapsemart.operators.numbering import max_id_subquery, number_rows
from lapsemart.operators.skew import is_broadcastable
from lapsemart.sources.scratch import materialize

# Caps the buckets used to compare two tables, so the bucket list can always be broadcast.
_NUM_CHECKSUM_BUCKETS = 1 << 16


def find_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target``. Null keys never match."""
    return batch.join(target.select(*keys), list(keys), "left_anti").select(
        *batch.columns
    )


def find_unlogged_rows(
    batch: DataFrame, log_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` with no null-safe match in ``log_df`` on ``columns``."""
    logged_keys = log_df.select(struct(*columns).alias("_logged"))
    return batch.join(logged_keys, struct(*columns) == col("_logged"), "left_anti")


def except_all_by_checksum(
    batch: DataFrame, target: DataFrame, bucket_key: Column
) -> DataFrame:
    """Compute ``batch.exceptAll(target)`` without shuffling unchanged or entirely new buckets.

    ``bucket_key`` is an integer expression, ideally one that new rows share with few existing rows.
    A bucket is unchanged if its row count and 128-bit checksum match on both sides.
    """
    columns = batch.columns
    bucket_id = coalesce(pmod(bucket_key, _NUM_CHECKSUM_BUCKETS), lit(0))
    batch, target = (
        df.select(*columns, bucket_id.alias("_part")) for df in (batch, target)
    )
    changed_buckets = materialize(
        _compute_checksums(batch, "_offered")
        .join(_compute_checksums(target, "_stored"), "_part", "left")
        .filter(~col("_offered").eqNullSafe(col("_stored")))
        .select("_part", isnull("_stored").alias("_is_new"))
    )

    def filter_by_bucket(df: DataFrame, condition: str) -> DataFrame:
        buckets = broadcast(changed_buckets.filter(condition))
        return df.join(buckets, "_part", "left_semi").select(*columns)

    diff_df = filter_by_bucket(batch, "NOT _is_new").exceptAll(
        filter_by_bucket(target, "NOT _is_new")
    )
    return filter_by_bucket(batch, "_is_new").union(diff_df)


def _compute_checksums(df: DataFrame, output_col: str) -> DataFrame:
    """Compute the row count and the sums of four 32-bit row hash words for each ``_part``."""
    # xxhash64 skips nulls, so add null indicators to capture their positions.
    hash_inputs = [*df.columns, *map(isnull, df.columns)]
    hashes = [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]
    words = (
        shiftright(shiftleft(row_hash, bits), 32)
        for row_hash in hashes
        for bits in (0, 32)
    )
    return df.groupBy("_part").agg(
        array(count("*"), *map(F.sum, words)).alias(output_col)
    )


def prefilter_target(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``target`` to the keys of a small ``batch``; otherwise return it unchanged.

    The broadcast semi join needs no shuffle and leaves few rows for a later join to shuffle.
    """
    batch_keys = batch.select(*keys)
    if is_broadcastable(target) or not is_broadcastable(batch_keys):
        return target
    return target.join(broadcast(batch_keys), list(keys), "left_semi")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``batch`` upserted. Nulls in ``batch`` overwrite existing values."""
    return find_new_rows(target, batch, keys).unionByName(batch)


def get_latest_surrogate_keys(
    dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return one surrogate key per natural key, taking the latest if there are duplicates."""
    return dimension.groupBy(natural_key).agg(F.max(surrogate_key).alias(surrogate_key))


def assign_surrogate_keys(
    df: DataFrame, target: DataFrame, surrogate_key: str, order: Sequence[str]
) -> DataFrame:
    """Fill null surrogate keys, continuing from the maximum key in ``target``.

    New keys are consecutive and follow ``order``, which must be unique among rows without a key.
    Those rows are sorted first so that ``df`` is evaluated only once.
    """
    numbered_df = number_rows(df, [col(surrogate_key).isNotNull(), *order], "_position")
    new_key = max_id_subquery(target, surrogate_key) + col("_position")
    return numbered_df.withColumn(surrogate_key, coalesce(surrogate_key, new_key)).drop(
        "_position"
    )
