"""Tests for LSH probe ordering and for nearest neighbour search against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lapsemart.llm import neighbours, queries
from lapsemart.llm.neighbours import (
    SearchSettings,
    is_cheaper_by_bucket,
    nearest_neighbours,
)
from lapsemart.llm.stable_hashing import (
    HashTables,
    map_to_unit_sphere,
    build_probe_sequence,
    tune_hash_tables,
)
from tests.llm.support import make_df
from tests.support import row_multiset, read_source_rows, tuples

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_clustered_vectors(num_rows: int) -> np.ndarray:
    """Generate vectors with varying norms, clustered around 30 centroids."""
    rng = np.random.default_rng(num_rows)
    centroids = rng.normal(size=(30, 24))[rng.integers(30, size=num_rows)]
    vectors = centroids + 0.25 * rng.normal(size=centroids.shape)
    return (vectors * rng.uniform(0.8, 1.2, size=(num_rows, 1))).astype(np.float32)


def validate_and_compute_recall(result_df, vectors: dict[int, list], k: int) -> float:
    """Validate the ranks and scores, and return recall@k against a brute-force search."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], dtype=np.float64)
    rows_by_query, hits = defaultdict(list), 0
    for query_id, *rest in sorted(tuples(result_df)):
        rows_by_query[query_id].append(rest)
    assert rows_by_query.keys() == set(ids[ids % 20 == 0])
    for query_id, rows in rows_by_query.items():
        scores = dict(
            zip(
                ids,
                (matrix * np.array(vectors[query_id], dtype=np.float64)).sum(axis=1),
            )
        )
        del scores[query_id]
        assert [rank for rank, _, _ in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
        assert all(score == pytest.approx(scores[i], 1e-12) for _, i, score in rows)
        true_top_k = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        hits += len({i for _, i, _ in rows} & set(true_top_k))
    return hits / (k * len(rows_by_query))


def test_probes_are_distinct_and_ordered_by_hit_rate():
    assert len({tuple(row) for row in build_probe_sequence(4, 1000)}) == 3**4
    rng = np.random.default_rng(0)
    points = map_to_unit_sphere(rng.normal(size=(4000, 16)))
    tables = HashTables.draw(17, tables=4, hashes=4, width=1.0, probes=81)
    neighbour_buckets = tables.buckets(points + 0.07 * rng.normal(size=points.shape))
    hit_rates = (tables.probes(points) == neighbour_buckets[..., None]).mean(
        axis=(0, 1)
    )
    rates_by_range = [
        hit_rates[a:b].mean() for a, b in ((0, 1), (1, 3), (3, 9), (9, 27), (27, 81))
    ]
    assert (
        rates_by_range == sorted(rates_by_range, reverse=True)
        and hit_rates.sum() > 0.99
    )


def test_tuned_tables_meet_target_recall_and_prune_most_rows():
    vectors = make_clustered_vectors(3000).astype(np.float64)
    points = map_to_unit_sphere(vectors, np.linalg.norm(vectors, axis=1).max())
    query_points = map_to_unit_sphere(vectors[:50])
    true_top_k = np.argsort(-vectors[:50] @ vectors.T)[:, :10]
    query_indices = np.repeat(np.arange(50), 10)
    tables = tune_hash_tables(
        query_points,
        points[true_top_k.ravel()],
        query_indices,
        points,
        10**6,
        tables=16,
        recall=0.95,
    )
    buckets = tables.buckets(points)[..., None]
    is_candidate = np.array(
        [(buckets == probes).any(axis=(1, 2)) for probes in tables.probes(query_points)]
    )
    assert is_candidate[query_indices, true_top_k.ravel()].mean() >= 0.95
    assert is_candidate.mean() < 0.2 and len(tables.crossings) > 1


def test_candidates_are_the_points_in_the_probed_buckets():
    points = map_to_unit_sphere(make_clustered_vectors(500).astype(np.float64))
    tables = HashTables.draw(25, tables=3, hashes=6, width=1.5, probes=7)
    buckets = tables.buckets(points)[..., None]
    expected_masks = [
        (buckets == probes).any(axis=(1, 2)) for probes in tables.probes(points)
    ]
    actual = [candidates.tolist() for candidates in tables.candidates(points, points)]
    assert actual == [np.flatnonzero(mask).tolist() for mask in expected_masks]


def test_partitioning_by_bucket_is_cheaper_only_for_very_large_searches():
    tables = HashTables.draw(65, tables=16, hashes=12, width=1.0, probes=100)
    assert not is_cheaper_by_bucket(10**7, 10**7 // 20, 1 << 16, tables)
    assert is_cheaper_by_bucket(10**10, 10**10 // 20, 1 << 16, tables)


def test_recall_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_source_rows(data_dir, "embeddings")
    }
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, data_dir), vectors, 20
        )
        >= 0.9
    )


def test_hot_bucket_is_tiled_and_held_out_queries_meet_target_recall(
    spark, monkeypatch
):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, list(enumerate(vectors)), VECTOR_SCHEMA)
    settings = SearchSettings(tables=6, sample_queries=40, tile_values=24 * 100)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
    )
    assert validate_and_compute_recall(result_df, dict(enumerate(vectors)), 10) >= 0.9

    monkeypatch.setattr(neighbours, "is_cheaper_by_bucket", lambda *args: True)
    by_bucket_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
    )
    assert row_multiset(by_bucket_df) == row_multiset(result_df)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, as_on_a_cluster
):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 1]),
        (3, [2, 1]),
        (2, [2, 5]),
        (1, [-4, 0]),
        (1, [-9, 0]),
    ]
    invalid_vectors = [None, [0, 0], [1, None], [1, np.nan], [np.inf, 1], [], [1, 1, 1]]
    rows = [
        *valid_rows,
        (None, [1, 0]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA, clashing=True)
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20)
    assert sorted(tuples(result_df)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -4.0),
    ]


def test_duplicate_ids_count_once_in_top_k(spark):
    vectors_df = make_df(
        spark,
        [(0, [1, 0]), *[(1, [3, 0])] * 5, (2, [2, 0]), (3, [1, 1])],
        VECTOR_SCHEMA,
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"), 2)
    assert sorted(tuples(result_df)) == [(0, 1, 1, 3.0), (0, 2, 2, 2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    assert tuples(nearest_neighbours(vectors_df, vectors_df, 5)) == []
