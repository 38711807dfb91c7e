"""Near-duplicate detection using SimHash fingerprints and pivot-based indexing.

A fingerprint's coordinates are its Hamming distances to fixed reference fingerprints (pivots). By
the triangle inequality, each coordinate difference is a lower bound on a pair's Hamming distance.

Spark shuffles distinct fingerprints into cells (buckets) of equal coordinates, chosen so that every
near-duplicate pair shares a cell. Within a cell, candidate pairs are pruned by their maximum
coordinate difference over additional pivots, then verified by exact Hamming distance. The search
has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    min_by,
    size,
    struct,
    xxhash64,
)

from lapsemart.llm.batches import bounded_slices
from lapsemart.llm.corpus import document_key, fetch_documents, sanitize_text
from lapsemart.operators.components import (
    connected_components,
    local_connected_components,
)
from lapsemart.operators.skew import skew_aware_join
from lapsemart.sources.scratch import materialize, materialize_with_count

_SHINGLE_SEED = 42
_FILTER_PIVOTS = np.random.default_rng(0).integers(2**64, size=32, dtype=np.uint64)
_MAX_FINGERPRINTS_IN_MEMORY = 1 << 15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. ``cell_size`` bounds the work per cell and does not
    affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Long texts are not
    truncated, and duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    components_df = _assign_components(
        documents, shingle_words, max_distance, cell_size
    )
    return components_df.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 1024,
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicate_groups`` component, keeping all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by text hash.
    """
    components_df = _assign_components(
        documents, shingle_words, max_distance, cell_size
    )
    canonical_keys = components_df.filter("key = keeper").select("key").distinct()
    return fetch_documents(documents, document_key(), canonical_keys).select(
        "document.*"
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute SimHash: the bitwise majority of XXH64 hashes of ASCII-lowercased word shingles."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in encoded],
            pa.int64(),
        )

    return compute_fingerprints(text)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Build edges over distinct fingerprints that preserve the near-duplicate components."""
    if max_distance < 0 or cell_size < 2 ** (max_distance + 2):
        raise ValueError(
            "A cell must hold at least 2 ** (max_distance + 2) fingerprints"
        )
    members = collect_list("fingerprint").alias("members")
    cells = (
        _assign_bounded_cells(fingerprints, max_distance, cell_size)
        .groupBy("cell")
        .agg(members)
    )
    candidate_cells = cells.select("members").filter(size("members") > 1)
    return candidate_cells.mapInArrow(
        partial(_build_cell_edges, max_distance), "node long, root long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's canonical key (``keeper``)."""
    fingerprint_col = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    hashed_df = materialize(
        documents.select(document_key().alias("key"), fingerprint_col)
    )

    def select_canonical_key(key: str) -> Column:
        return min_by(key, struct(isnull(f"{key}.doc_id"), key)).alias("keeper")

    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(select_canonical_key("key"))
    )
    edges = build_fingerprint_edges(
        distinct_df.select("fingerprint"), max_distance, cell_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots, "fingerprint", "left")
    components_df = materialize(
        components_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_keys = skew_aware_join(
        components_df.drop("keeper"),
        components_df.groupBy("root").agg(select_canonical_key("keeper")),
        ["root"],
    )
    return skew_aware_join(hashed_df, canonical_keys.drop("root"), ["fingerprint"])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, ``lower`` and ``split`` handle only ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _assign_bounded_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign fingerprints to cells, splitting with new pivots until none exceeds ``cell_size``."""
    bounded_dfs = []
    pending_df = fingerprints.withColumn("cell", lit(0))
    for level in count():
        assigned_df = _subdivide_cells(pending_df, max_distance, seed=level)
        cell_counts = assigned_df.groupBy("cell").count()
        oversized_df, n_oversized = materialize_with_count(
            cell_counts.filter(col("count") > cell_size)
        )
        if not n_oversized:
            return reduce(DataFrame.union, bounded_dfs, assigned_df)
        bounded_dfs.append(
            skew_aware_join(assigned_df, oversized_df, ["cell"], "left_anti")
        )
        pending_df = materialize(
            skew_aware_join(assigned_df, oversized_df, ["cell"], "left_semi")
        )


def _subdivide_cells(cells: DataFrame, max_distance: int, seed: int) -> DataFrame:
    """Assign each fingerprint to several subcells so that near duplicates share at least one.

    The 32 pivots are disjoint two-bit masks. Coordinates are relative to the distance from zero, so
    flipping a bit changes exactly one. With the coordinates split into ``max_distance + 2`` groups,
    near duplicates match on at least two full groups, so each pair of groups forms a subcell key.
    """
    fingerprint_col = col("fingerprint")
    pivot_bits = np.random.default_rng(seed).permutation(64).reshape(32, 2)
    coordinates = [
        bit_count(fingerprint_col.bitwiseXOR(lit(pivot).cast("long")))
        - bit_count(fingerprint_col)
        for pivot in (np.int64(1) << pivot_bits).sum(axis=1).tolist()
    ]
    # Each coordinate is -2, 0 or 2, so a group can be encoded as a single base-3 number.
    groups = {
        f"group{i}": reduce(
            lambda acc, x: 3 * acc + x, coordinates[i :: max_distance + 2]
        )
        for i in range(max_distance + 2)
    }
    group_pairs = enumerate(combinations(groups, 2))
    subcell_keys = array(
        *(xxhash64("cell", lit(table_idx), *pair) for table_idx, pair in group_pairs)
    )
    return cells.withColumns(groups).select(
        "fingerprint", explode(subcell_keys).alias("cell")
    )


def _build_cell_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cells' near-duplicate pairs, reduced to at most one edge per fingerprint."""
    for batch in batches:
        cell_sizes = batch["members"].value_lengths().to_numpy()
        for cell_slice in bounded_slices(cell_sizes, _MAX_FINGERPRINTS_IN_MEMORY):
            members = batch["members"][cell_slice].flatten()
            pairs = _find_near_pairs(
                members.to_numpy().view(np.uint64), cell_sizes[cell_slice], max_distance
            )
            yield local_connected_components(
                *(members.take(indices) for indices in np.hstack(list(pairs)))
            )


def _find_near_pairs(
    members: np.ndarray, cell_sizes: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield near-duplicate index pairs within each cell. Cells are contiguous in ``members``."""
    pivot_distances = np.bitwise_count(members[:, None] ^ _FILTER_PIVOTS).astype(
        np.int8
    )
    cell_end = np.repeat(np.cumsum(cell_sizes), cell_sizes)
    left = np.arange(len(members))
    for offset in range(1, cell_sizes.max()):
        left = left[left + offset < cell_end[left]]
        lower_bound = np.abs(
            pivot_distances[left] - pivot_distances[left + offset]
        ).max(axis=1)
        candidates = left[lower_bound <= max_distance]
        hamming_distances = np.bitwise_count(
            members[candidates] ^ members[candidates + offset]
        )
        verified = candidates[hamming_distances <= max_distance]
        yield np.stack([verified, verified + offset])
