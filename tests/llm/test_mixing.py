"""Test source mixing targets and weighted fair queuing against pure-Python calculations."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from lapsemart.llm import queries
from lapsemart.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.llm.support import (
    make_df,
    edge_case_rows,
    generate_prose,
    collect_records,
    words,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    row_multiset,
    session_settings,
    read_source_rows,
    tuples,
)


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, cycle((5, 2, 1)))), {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_meets_targets(actual: list[dict], input_rows: list[tuple]) -> None:
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in actual) == Counter(
        (doc_id, len(words(text)), source) for doc_id, text, source in set(input_rows)
    )
    by_source = defaultdict(list)
    for row in actual:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert all(
            row["target"] == pytest.approx(float(target), 1e-12) for row in group
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in group)
        assert abs(sum(row["taken"] for row in group) - target) <= max(
            row["size"] for row in group
        )
    assert sum(row["taken"] for row in actual) <= 1.5 * sum(sizes.values())


def build_mix_plan(documents):
    return plan_mix(
        documents, assign_cyclic_weights(documents, (5, 2, 1)), 1.5, 2
    ).drop("key")


def test_sample_mix_meets_targets(spark, sample_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_source_rows(sample_dir, "documents")
    ]
    assert_meets_targets(collect_records(queries.source_mix(spark, sample_dir)), rows)


def test_edge_cases_meet_targets_regardless_of_partitioning(spark):
    rows = [
        *edge_case_rows(),
        (30, "", "only empty"),
        (31, "a b", "😀"),
        (32, "a b", "\uffff"),
    ]
    plan = build_mix_plan(make_df(spark, rows, clashing=True))
    actual = [
        row | {"taken": row["size"] * len(row["offsets"])}
        for row in collect_records(plan)
    ]
    assert_meets_targets(actual, rows)
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert row_multiset(
            build_mix_plan(make_df(spark, rows[::-1]).repartition(5))
        ) == row_multiset(plan)


def test_every_prefix_of_mix_matches_source_weights(spark, as_on_a_cluster):
    rows = [(n, generate_prose(n, 5 + n % 7), "aaabbc-"[n % 7]) for n in range(700)]
    weights = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", 2)], "source string, weight int"
    )
    plan = collect_records(
        plan_mix(make_df(spark, rows), weights, budget_share=0.8, max_passes=3)
    )
    mix = sorted(
        (offset, row["size"], row["source"])
        for row in plan
        for offset in row["offsets"]
    )
    assert [offset for offset, _, _ in mix] == [
        0,
        *accumulate(size for _, size, _ in mix[:-1]),
    ]

    cumulative_sizes = Counter()
    for offset, size, source in mix:
        cumulative_sizes[source] += size
        for name, share in {"a": 0.25, "b": 0.25, "c": 0.5, "-": 0}.items():
            assert abs(cumulative_sizes[name] - share * (offset + size)) <= 11
    for source in "abc":
        repeat_counts = {len(row["offsets"]) for row in plan if row["source"] == source}
        assert max(repeat_counts) - min(repeat_counts) == 1


def test_documents_are_repeated_and_ordered_as_planned(spark):
    documents = make_df(spark, edge_case_rows()[3:], clashing=True)
    plan = plan_mix(documents, assign_cyclic_weights(documents, (5, 2, 1)), 1.5, 2)
    mixed_df = mix_documents(documents, plan, in_order=True)
    assert mixed_df.dtypes == documents.dtypes
    assert row_multiset(mixed_df).keys() <= row_multiset(documents).keys()
    by_offset = {
        offset: (row["doc_id"], row["source"])
        for row in collect_records(plan)
        for offset in row["offsets"]
    }
    assert tuples(mixed_df.select("doc_id", "source")) == [
        by_offset[offset] for offset in sorted(by_offset)
    ]


def test_empty_input_produces_empty_mix(spark):
    assert collect_records(build_mix_plan(make_df(spark, []))) == []
