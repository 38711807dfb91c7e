"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from lapsemart.session import get_shuffle_partitions

# Approximate row count at which a key is considered hot. The session config overrides the default.
HOT_KEY_ROWS_SETTING = "spark.lapsemart.hotKeyRows"
HOT_KEY_ROWS = 10_000

# Collect hash buckets rather than keys, so the result is bounded however many keys are hot.
# A non-hot key that shares a bucket with a hot key is salted too, which is harmless.
_NUM_HASH_BUCKETS = 1 << 20

_SAMPLED_ROWS_PER_HOT_KEY = 30

# Salt hot keys finely enough that this many salt values add up to an average task's row count.
_SALTS_PER_TASK = 8

# Cache the hot buckets of recently sampled tables, so a job's joins on the same key share one scan.
_HOT_BUCKET_CACHE_SIZE = 64
_hot_bucket_cache: dict[tuple, dict[int, list[int]]] = {}


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are sized within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt count (nulls included), or None if no key is hot.

    Counts are estimated from a sample. They affect only how work is distributed, never the result.
    """
    if is_broadcastable(df):
        return None
    # Cast so that a key hashes identically in another table that stores it as a different type.
    cast_keys = ", ".join(
        f"try_cast(`{key}` AS {dict(df.dtypes)[key]})" for key in keys
    )
    bucket_expr = f"pmod(xxhash64({cast_keys}), {_NUM_HASH_BUCKETS})"
    when_clauses = " ".join(
        f"WHEN {bucket_expr} IN ({', '.join(map(str, buckets))}) THEN {salt_count}"
        for salt_count, buckets in _find_hot_buckets(
            df.select(*keys), bucket_expr
        ).items()
    )
    return expr(f"CASE {when_clauses} ELSE 1 END") if when_clauses else None


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches every hot key of ``df``, or None if no key is hot."""
    salt_count = estimate_salt_counts(df, keys)
    return None if salt_count is None else salt_count > 1


def _find_hot_buckets(keys: DataFrame, bucket_expr: str) -> dict[int, list[int]]:
    """Return the hash buckets with hot keys, grouped by the salt count their largest key needs."""
    spark = keys.sparkSession
    hot_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    num_partitions = max(2, get_shuffle_partitions(spark))
    plan = keys._jdf.queryExecution().optimizedPlan()
    cache_key = (
        plan.semanticHash(),
        estimate_size_in_bytes(keys),
        bucket_expr,
        hot_threshold,
        num_partitions,
    )
    if (cached := _hot_bucket_cache.get(cache_key)) is not None:
        return cached

    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    sample_counts = (
        keys.sample(fraction=fraction, seed=0).groupBy(*keys.columns).count()
    )
    hot_bucket = when(col("count") >= hot_threshold * fraction, expr(bucket_expr))
    bucket_stats = (
        sample_counts.groupBy(hot_bucket).agg(F.max("count"), F.sum("count")).collect()
    )
    rows_per_salt = sum(row_count for *_, row_count in bucket_stats) / (
        num_partitions * _SALTS_PER_TASK
    )
    buckets_by_salt_count: dict[int, list[int]] = {}
    for bucket_id, max_key_rows, _ in sorted(
        row for row in bucket_stats if row[0] is not None
    ):
        exponent = max(1, math.ceil(math.log2(max_key_rows / rows_per_salt)))
        buckets_by_salt_count.setdefault(min(num_partitions, 2**exponent), []).append(
            bucket_id
        )
    if len(_hot_bucket_cache) >= _HOT_BUCKET_CACHE_SIZE:
        _hot_bucket_cache.clear()
    _hot_bucket_cache[cache_key] = buckets_by_salt_count
    return buckets_by_salt_count


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
    skew_of: DataFrame | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    A small lookup table is broadcast. Otherwise both sides are shuffled, each hot key is salted in
    proportion to its row count, and only the lookup rows for those keys are replicated.

    ``how`` is inner, left, left_semi or left_anti, and ``condition`` is an extra join predicate.
    ``skew_of`` is a cheaper DataFrame with the same keys as ``df``, used to detect hot keys.
    Passing a unique column of ``df`` as ``row_id`` enables predicate pushdown through the join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if is_broadcastable(lookup_df):
        lookup_df = broadcast(lookup_df)
    elif (salt_count := estimate_salt_counts(skew_of or df, keys)) is not None:
        salt_hash = F.hash(row_id) if row_id else _deterministic_salt(df, keys)
        df = df.withColumn("_salt", pmod(salt_hash, salt_count))
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        keys = [*keys, "_salt"]

    aliases = {key: f"_table_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    join_condition = reduce(
        and_, key_conditions if condition is None else [*key_conditions, condition]
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        "_salt", *aliases.values()
    )


def _deterministic_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies within a key but, unlike a random one, is stable on task retry.

    Hashing a non-key column spreads a partition's rows, and the partition id spreads identical rows.
    """
    hash_col = next((name for name in df.columns if name not in keys), keys[0])
    return F.hash(hash_col).cast("bigint") + spark_partition_id()
