"""Tests for text metrics, quality verdicts and rule ordering in the filter cascade."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, repeat, sha2

from lapsemart.llm import quality, queries, queries_sql
from lapsemart.llm.quality import RuleEstimate, QualityRule
from tests.llm.support import (
    make_df,
    edge_case_rows,
    generate_prose,
    uses_python_worker,
    words,
)
from tests.support import assert_matches_sql, row_multiset, read_source_rows, tuples


def reference_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, sample_dir, queries_sql.QUALITY_VERDICTS)
    assert not uses_python_worker(verdicts_df)


def test_verdicts_agree_with_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    verdict_by_doc = dict(tuples(verdicts_df.select("doc_id", "kept")))
    labels = [
        row
        for row in read_source_rows(sample_dir, "labels")
        if row["doc_id"] in verdict_by_doc
    ]
    assert sum(
        verdict_by_doc[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "A ", "a b c\n", "\n", "\r\n", "\t", "<", "😀", "\u00a0"]
    texts = (
        "".join(rng.choices(fragments, k=length)) for length in list(range(30)) * 6
    )
    rows = [*enumerate(texts, 100), *edge_case_rows(), (50, "go " * 20_000)]
    metrics_df = quality.with_text_metrics(make_df(spark, rows, clashing=True))
    expected = Counter((row[0], *reference_metrics(row[1])) for row in rows)
    assert (
        row_multiset(metrics_df.select("doc_id", *quality.METRIC_COLUMNS)) == expected
    )


def test_each_rule_rejects_its_target_defect(spark):
    # Each rejected case is clean text with one deliberate defect.
    clean_words = words(generate_prose(1, 120))
    texts = {
        None: " ".join(clean_words[:50]),
        "too_short": " ".join(clean_words[:49]),
        "repetitive": " ".join(clean_words[:40] * 2),
        "odd_word_length": " ".join(word * 4 for word in clean_words),
        "many_symbols": "## ".join(clean_words),
        "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(clean_words)),
        "shouting": " ".join(clean_words).upper(),
        "repeated_lines": " ".join(clean_words) + "\nNext" * 5,
    }
    verdicts_df = quality.apply_quality_rules(
        make_df(spark, [(0, text, name) for name, text in texts.items()])
    )
    assert row_multiset(verdicts_df.select("source", "rejected_by")) == Counter(
        (name, name) for name in texts
    )


def test_rules_are_ordered_by_rejection_rate_per_unit_cost(spark):
    def slow_predicate(metrics: quality.TextMetrics):
        return (F.length(sha2(repeat(metrics.text, 3000), 512)) > 0) & (
            metrics.n_words < 80
        )

    rules = [
        QualityRule("rejects nothing", lambda metrics: metrics.n_words < 0),
        QualityRule("slow", slow_predicate),
        QualityRule("quick", lambda metrics: metrics.n_words < 50),
    ]
    documents_df = make_df(spark, [(n, generate_prose(n, n % 100)) for n in range(400)])
    cascade = quality.plan_cascade(documents_df, rules)
    rejection_rates = [
        (estimate.rule.name, estimate.rejected_share) for estimate in cascade
    ]
    assert rejection_rates == [("quick", 0.5), ("slow", 0.8), ("rejects nothing", 0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = quality.BASE_RULES[0], QualityRule(
        "trap", lambda metrics: raise_error(metrics.text).isNull()
    )
    rejection_col = quality.first_rejection(
        [RuleEstimate(rule, 0, 0) for rule in rules]
    )
    assert tuples(make_df(spark, [(1, "short")]).select(rejection_col)) == [
        ("too_short",)
    ]


def test_accepted_rows_pass_unchanged(spark):
    documents_df = make_df(spark, edge_case_rows(), clashing=True)
    accepted_df = quality.drop_rejected(documents_df)
    assert row_multiset(accepted_df) == Counter(
        row for row in tuples(documents_df) if len(words(row[1])) >= 50
    )


def test_empty_input_preserves_rule_order(spark):
    cascade = quality.plan_cascade(make_df(spark, []))
    assert tuple(estimate.rule for estimate in cascade) == quality.DEFAULT_RULES
    assert quality.drop_rejected(make_df(spark, [])).count() == 0
