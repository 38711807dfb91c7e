"""Tests for PII tagging on held-out lines, decoding against brute force, and format validation.

All names, addresses and numbers in this module are synthetic test data.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsemart.llm import crf, pii, queries
from lapsemart.llm.pii_examples import generate_labelled_examples
from lapsemart.llm.word_shapes import WordShapeExtractor
from tests.llm.support import make_df, edge_case_rows, generate_prose, collect_records
from tests.support import row_multiset, read_source_rows


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def is_card_number(number: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))
    )
    return (
        16 <= len(number) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda v: is_card_number(extract_digits(v))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(extract_digits(v)) <= 15),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_labelled_examples(spark))


@pytest.fixture(scope="module")
def shaper():
    return WordShapeExtractor()


TEXT_FRAGMENTS = [
    *"@.-_+ ()é\n",
    "a",
    "b.c",
    "z" * 35,
    "0",
    "25",
    "0256",
    "1.2.3.4",
    "4111 1111 1111 1111",
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_validated_spans_match_reference_regexes(text):
    assert pii.find_validated_spans(text) == reference_spans(text)


def test_long_character_runs_do_not_take_quadratic_time():
    assert (
        pii.find_validated_spans(
            f"{'a' * 500_000} @ {'1' * 500_000} 1.1.1.{'9' * 5000}"
        )
        == []
    )


def test_sample_findings_include_every_validated_span(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_source_rows(sample_dir, "documents")
    }
    findings = collect_records(queries.personal_data_findings(spark, sample_dir))
    assert sorted(row["doc_id"] for row in findings) == sorted(texts)
    for row in findings:
        text = texts[row["doc_id"]]
        base_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{k}"] == sum(s.startswith(k) for s in base_spans)
            for k in REFERENCE_FORMATS
        )
        card_spans = (
            f"card:{m.start()}:{m.end()}" for m in re.finditer(r"\b\d{16}\b", text)
        )
        assert {*base_spans, *card_spans} <= set(row["spans"].split(","))
        assert not row["spans"] or re.search(r"@|\d{4}|(\.\d+){3}", text)


def test_held_out_lines_are_tagged_accurately(spark, tagger, shaper):
    lines = collect_records(generate_labelled_examples(spark, lines=600, seed=1))
    spans_by_line = tagger.tag([line["text"] for line in lines], shaper)
    predicted = {(n, *span) for n, spans in enumerate(spans_by_line) for span in spans}
    expected = {
        (n, *span.values()) for n, line in enumerate(lines) for span in line["spans"]
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 we met Dr. Zoë Okafor on Monday", [("person", "Zoë Okafor")]),
        ("ring (555) 010-4477 after six", [("phone", "(555) 010-4477")]),
        ("or 555-010-4478", [("phone", "555-010-4478")]),
        ("it was 1234 5678 1234 5671, she said", [("card", "1234 5678 1234 5671")]),
        (
            "write to kim [at] example [dot] org today",
            [("email", "kim [at] example [dot] org")],
        ),
        ("filed under 000-12-3456.", [("national_id", "000-12-3456")]),
        (
            "On 2024-03-15 the Northern Union sold 1,250,000 copies of version 2.4.1.",
            [],
        ),
    ],
)
def test_tagger_detects_pii_missed_by_format_validation(tagger, shaper, text, expected):
    (spans,) = tagger.tag([text], shaper)
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected
    assert pii.find_validated_spans(text) == []


def test_viterbi_decoding_matches_brute_force(tagger, shaper):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(*tagger.model.weights.shape[:2], 3))
    model = crf.ChainModel(tagger.model.features, weights, 4 * rng.normal(size=(3, 3)))
    tokens = shaper.tokenize(["Dr. A b@c.d 12", "", "one\n+1 (2) 3-4\n\nx Y"])
    scores, expected = model.label_scores(tokens), []
    for line_scores in np.split(scores, np.cumsum(tokens.line_lengths)[:-1]):
        path_scores = {
            path: line_scores[range(len(line_scores)), path].sum()
            + sum(model.transitions[transition] for transition in pairwise(path))
            for path in product(range(3), repeat=len(line_scores))
        }
        expected += max(path_scores, key=path_scores.get)
    assert model.decode(tokens).tolist() == expected != scores.argmax(axis=1).tolist()


def test_edge_case_rows_pass_through_and_long_text_is_fully_scanned(
    spark, tagger, as_on_a_cluster
):
    long_text = generate_prose(1, 20_000).replace("\n", " ") + " kim@example.org"
    documents_df = make_df(spark, [*edge_case_rows(), (99, long_text)], clashing=True)
    result_df = pii.find_personal_data(documents_df, tagger)
    assert row_multiset(result_df.drop("spans")) == row_multiset(
        documents_df.drop("spans")
    )
    spans = [
        (row["doc_id"], *span.values())
        for row in collect_records(result_df)
        for span in row["spans"]
    ]
    assert spans == [(99, "email", len(long_text) - 15, len(long_text), True)]
    assert collect_records(pii.find_personal_data(make_df(spark, []), tagger)) == []


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [None, ("email", None, 1)])]]
)
def test_validated_spans_are_returned_when_tagger_has_no_training_labels(spark, rows):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    untrained_tagger = pii.train_tagger(spark.createDataFrame(rows, schema))
    (row,) = collect_records(
        pii.find_personal_data(
            make_df(spark, [(1, "Dr. Lee, 1.2.3.4")]), untrained_tagger
        )
    )
    assert Counter(span["kind"] for span in row["spans"]) == {"ip": 1}
