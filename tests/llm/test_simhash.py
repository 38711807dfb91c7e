"""Tests for SimHash fingerprints and their connected components against brute force."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lapsemart.llm import queries, simhash
from lapsemart.operators.components import connected_components
from tests.llm.support import (
    make_df,
    lowercase_words,
    edge_case_rows,
    physical_plan,
    generate_prose,
)
from tests.support import row_multiset, read_source_rows, tuples


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = lowercase_words(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in set_bits)


def reference_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a in fingerprints:
        for b in fingerprints:
            if (a ^ b).bit_count() <= max_distance and b not in components[a]:
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return components


def reference_groups(rows: list[tuple]) -> Counter:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    components = reference_components(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                i
                for i, v in doc_fingerprints
                if v in components[fingerprint] and i is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_sample_groups_match_brute_force(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(tiny_dir, "documents")
    ]
    expected = Counter(
        (i, f"{fingerprint:016x}", root)
        for i, fingerprint, root in reference_groups(rows)
    )
    assert row_multiset(queries.simhash_groups(spark, tiny_dir)) == expected
    assert any(doc_id != root for doc_id, _, root in expected)


def test_edge_case_rows_match_brute_force(spark, as_on_a_cluster):
    groups_df = simhash.find_near_duplicate_groups(
        make_df(spark, edge_case_rows(), clashing=True)
    )
    actual = Counter(
        (i, fingerprint % 2**64, root) for i, fingerprint, root in tuples(groups_df)
    )
    assert actual == reference_groups(edge_case_rows())
    assert {(1, 0, 1), (2, 0, 1), (3, 0, 1)} <= actual.keys()


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 1024), (2, 1024), (2, 40), (3, 80)]
)
def test_oversized_cells_preserve_connected_components(spark, distance, cell_size):
    rng = Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)] + [2**63 + 5] * 60
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 8
    }
    signed_fingerprints = np.array(list(fingerprints), dtype=np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed_fingerprints})
    )
    edges_df = simhash.build_fingerprint_edges(fingerprints_df, distance, cell_size)
    members_by_root = {}
    for node, root in tuples(connected_components(edges_df)):
        members_by_root.setdefault(root, {root % 2**64}).add(node % 2**64)
    expected = {
        group
        for group in reference_components(fingerprints, distance).values()
        if len(group) > 1
    }
    assert set(map(frozenset, members_by_root.values())) == expected


def test_deduplication_keeps_one_intact_row_per_group(spark, as_on_a_cluster):
    long_text = generate_prose(11, 4000)
    rows = [
        *edge_case_rows(),
        (31, long_text),
        (30, long_text.replace(" ", " extra ", 1)),
        (32, long_text.swapcase()),
    ]
    documents_df = make_df(spark, rows, clashing=True)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert "hashpartitioning(cast(key" not in physical_plan(deduplicated_df)
    assert row_multiset(deduplicated_df) <= row_multiset(documents_df)
    id_counts = Counter(doc_id for doc_id, *_ in tuples(deduplicated_df))
    assert id_counts == Counter([1, 4, 5, 6, 7, 9, 10, 11, 12, 12, None, -20, 30, 32])


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_df(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(make_df(spark, [])).count() == 0


def test_rejects_too_small_cell_size(spark):
    with pytest.raises(ValueError, match="cell"):
        simhash.build_fingerprint_edges(
            spark.range(1).toDF("fingerprint"), 2, cell_size=3
        )
