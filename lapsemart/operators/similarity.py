"""Similarity self-join for strings within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    reverse,
    right,
    sequence,
    struct,
    substring,
    xxhash64,
)

from lapsemart.operators.dedup import find_duplicate_keys
from lapsemart.operators.skew import skew_aware_join
from lapsemart.session import get_shuffle_partitions
from lapsemart.sources.scratch import materialize

# Target tile size. Rows with the same text are split into tiles to spread their pairs across tasks.
TILE_ROWS = 1_000


def find_pairs_within_one_edit(
    df: DataFrame,
    id_col: str,
    block_cols: Sequence[str],
    text_col: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return all row pairs with equal ``block_cols`` and ``text_col`` within edit distance 1.

    The result has both rows as structs ``a`` and ``b``, where ``a`` has the smaller unique
    ``id_col``, and their ``distance`` (0 or 1). An edit inserts, deletes or substitutes one
    code point.

    Matching runs on distinct spellings and joins only the matches, so intermediate data grows with
    the number of characters and result pairs rather than quadratically with block size.
    """
    records = df.select(
        struct(struct(*block_cols).alias("block"), col(text_col).alias("text")).alias(
            "spelling"
        ),
        struct(id_col, *(name for name in df.columns if name != id_col)).alias("row"),
    )
    spellings = materialize(
        records.groupBy("spelling").agg(
            F.min(f"row.{id_col}").alias("id"), count("*").alias("size")
        )
    ).withColumn("tiles", ceil(col("size") / tile_rows))

    exact_matches = spellings.filter("size > 1").select(
        "id", "tiles", "id", "tiles", lit(0)
    )
    matches = _match_deletion_variants(
        materialize(_filter_by_shared_half(spellings))
    ).union(exact_matches)

    tile_id = pmod(xxhash64(f"row.{id_col}"), col("tiles"))
    tiled_df = skew_aware_join(records, spellings, ["spelling"], "inner").select(
        "id", tile_id, "row"
    )
    # A few rows can fan out into many pairs, so the partition count must not depend on input size.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    for side in "ab":
        tile_key = [f"id_{side}", f"tile_{side}"]
        matches = (
            matches.withColumn(f"tile_{side}", _explode_range(col(f"tiles_{side}")))
            .repartition(num_partitions, *tile_key)
            .join(tiled_df.toDF(*tile_key, side), tile_key)
        )
    return matches.filter((col("distance") == 1) | (col("a") < col("b"))).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "distance"
    )


def find_transposition_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return row pairs ``a``, ``b`` (both orders) whose texts differ by one adjacent transposition."""
    text = col(f"a.{text_col}")
    position = col("at")
    transposed = overlay(text, reverse(substring(text, position + 1, 2)), position + 1)
    variants = (
        df.filter(length(text_col) > 1)
        .select(
            struct("*").alias("a"), _explode_range(length(text_col) - 1).alias("at")
        )
        .filter(transposed != text)
    )
    right_df = df.select(struct("*").alias("b"))
    return variants.join(right_df, transposed == col(f"b.{text_col}")).drop("at")


def _filter_by_shared_half(spellings: DataFrame) -> DataFrame:
    """Prefilter to spellings that share a half-length prefix or suffix, usually a small subset.

    A single edit leaves one half of a string unchanged. The half length comes from the shorter
    string of a pair, which has either the spelling's length or one character less.
    """
    block = col("spelling.block")
    text = col("spelling.text")
    half_lengths = [floor((length(text) - length_diff) / 2) for length_diff in (0, 1)]
    hashes = (
        xxhash64(block, affix_fn(text, n))
        for affix_fn in (left, right)
        for n in half_lengths
    )
    halves = spellings.withColumn("half", explode(array_distinct(array(*hashes))))
    shared_halves = materialize(find_duplicate_keys(halves, ["half"]).select("half"))
    return (
        skew_aware_join(halves, shared_halves, ["half"], "left_semi")
        .drop("half")
        .distinct()
    )


def _match_deletion_variants(spellings: DataFrame) -> DataFrame:
    """Find spelling pairs at edit distance 1 by joining on single-character deletion variants.

    Two strings differ by a substitution if deleting the same position gives the same variant, and
    by an insertion if one is a deletion variant of the other.

    Broadcast joins must be avoided: Spark would underestimate the exploded data (one row per
    character) from the size of the small spellings files.
    """
    block = col("spelling.block")
    text = col("spelling.text")
    position = col("at")
    variant = concat(
        text.substr(lit(1), position), text.substr(position + 2, length(text))
    )
    variants = (
        spellings.filter(text != "")
        .withColumn("at", _explode_range(length(text)))
        .select("id", xxhash64(block, variant), "at")
    )
    left_df = variants.toDF("id_a", "hash", "at").hint("merge")
    substitutions = left_df.join(
        variants.toDF("id_b", "hash", "at"), ["hash", "at"]
    ).filter("id_a < id_b")
    full_text_hashes = spellings.select("id", xxhash64(block, text))
    insertions = left_df.join(full_text_hashes.toDF("id_b", "hash"), "hash")
    pairs = (
        substitutions.select("id_a", "id_b")
        .union(insertions.select("id_a", "id_b"))
        .distinct()
    )

    for side in "ab":
        details = spellings.select("id", "spelling", "tiles").hint("merge")
        pairs = pairs.join(
            details.toDF(f"id_{side}", side, f"tiles_{side}"), f"id_{side}"
        )
    is_true_match = (col("a.block") == col("b.block")) & (
        levenshtein("a.text", "b.text", 1) == 1
    )
    return pairs.filter(is_true_match).select(
        "id_a", "tiles_a", "id_b", "tiles_b", lit(1).alias("distance")
    )


def _explode_range(stop: Column) -> Column:
    """Generate one row per integer in ``[0, stop)``. ``stop`` must be positive."""
    return explode(sequence(lit(0), stop - 1))
