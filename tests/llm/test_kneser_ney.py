"""Test the distributed Kneser-Ney model against an in-memory reference implementation."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem

from lapsemart.llm import kneser_ney, ngram_counts, queries
from lapsemart.llm.hash_arrays import HashMapLayout, MappedHashMap
from lapsemart.llm.kneser_ney import KneserNeyModel, score_documents, train_model
from tests.llm.support import (
    make_df,
    lowercase_words,
    edge_case_rows,
    generate_prose,
    collect_records,
)
from tests.support import read_source_rows

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for (*context, token), count in counts.items():
                self.followers[tuple(context)][token] = count
            self.discounts[length] = self.estimate_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(token_counts.values()),
                sum(self.discount(context, n) for n in token_counts.values()),
            )
            for context, token_counts in self.followers.items()
        }

    @staticmethod
    def estimate_discounts(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + lowercase_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context: tuple, token: str) -> float:
        backoff_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.tokens) + 1)
        )
        if context not in self.sums:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context].get(token, 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * backoff_prob
        ) / total

    def scores(self, text: str | None) -> list:
        ngrams = self.ngrams(text)
        smoothed_total = self.tokens.total() + 0.5 * (len(self.tokens) + 1)
        return [
            len(ngrams),
            sum(ngram[-1] in self.tokens for ngram in ngrams),
            sum(
                log10((self.tokens[ngram[-1]] + 0.5) / smoothed_total)
                for ngram in ngrams
            ),
            sum(log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams),
        ]


def assert_scores_match(
    scored_df, reference: ReferenceModel, expected_count: int
) -> None:
    actual = collect_records(scored_df)
    assert len(actual) == expected_count
    for row in actual:
        scores = [
            row[name] for name in ("n_tokens", "n_known", "unigram_score", "score")
        ]
        assert scores == pytest.approx(reference.scores(row["text"]), rel=1e-9)
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(
        [generate_prose(seed, 900) for seed in range(9)] + ["a b c a b d"] * 3, 3
    )
    for context in [(START, START), ("a", "b"), ("unseen", "b"), ("b", "unseen")]:
        total = sum(
            reference.probability(context, token)
            for token in [*reference.tokens, "unseen"]
        )
        assert total == pytest.approx(1)


def test_sample_scores_match_reference_and_beat_baseline(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_source_rows(tiny_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceModel([texts[doc_id] for doc_id in texts.keys() - held_out], 3)
    actual = collect_records(queries.language_model_scores(spark, tiny_dir))
    assert len(actual) == len(texts)
    assert {row["doc_id"] for row in actual if row["held_out"]} == held_out
    for row in actual:
        scores = [row[name] for name in ("n_tokens", "n_known", "base_score", "score")]
        assert scores == pytest.approx(reference.scores(texts[row["doc_id"]]), rel=1e-9)
        assert row["train_tokens"] == reference.tokens.total()
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )


@pytest.mark.parametrize("order", [1, 2, 5])
def test_sharded_model_matches_reference_on_edge_cases(
    spark, order, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "_NGRAMS_BEFORE_SUMMING", 50)
    train_rows = [*edge_case_rows(), (20, "the hot pair " * 4000)]
    model = train_model(
        make_df(spark, train_rows, clashing=True), order, shard_entries=600
    )
    assert model.vocabulary.shards > 1
    rows = [*train_rows, (30, generate_prose(30)), (31, "never seen, the hot")]
    scored_df = score_documents(make_df(spark, rows, clashing=True), model)
    assert_scores_match(
        scored_df, ReferenceModel([row[1] for row in train_rows], order), len(rows)
    )


def test_saved_model_can_be_loaded_but_not_overwritten(spark, tmp_path):
    documents = make_df(spark, [(1, generate_prose(1)), (2, generate_prose(2))])
    model_dir = str(tmp_path / "a model")
    train_model(documents.filter("doc_id = 1"), model_dir=model_dir)
    scored_df = score_documents(documents, KneserNeyModel.load(spark, model_dir))
    assert_scores_match(scored_df, ReferenceModel([generate_prose(1)], 3), 2)
    with pytest.raises(FileExistsError):
        train_model(documents, model_dir=model_dir)


def test_model_on_unmounted_storage_is_copied_to_workers(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_MOUNTED_SCHEMES", ())
    documents = make_df(spark, [(1, generate_prose(1))])
    scored_df = score_documents(documents, train_model(documents))
    assert_scores_match(scored_df, ReferenceModel([generate_prose(1)], 3), 1)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_model(make_df(spark, []))
    assert_scores_match(
        score_documents(make_df(spark, [(1, "a b")]), model), ReferenceModel([], 3), 1
    )
    assert collect_records(score_documents(make_df(spark, []), model)) == []


@pytest.mark.parametrize("whole_hashes", [False, True])
@pytest.mark.parametrize("entries", [0, 1, 5000])
def test_hash_map_round_trips_values(tmp_path, whole_hashes, entries):
    rng = np.random.default_rng(0)
    layout = HashMapLayout("numbers", 3, 2, whole_hashes)
    hashes, missing_hashes = np.sort(
        rng.integers(2**64, size=(2, entries), dtype=np.uint64)
    )
    values = rng.integers(1, [[4], [2**40]], size=(2, entries))
    for shard in [0, 1, 2, 2]:
        in_shard = layout.shard_of(hashes) == shard
        layout.write(
            (LocalFileSystem(), str(tmp_path)),
            shard,
            hashes[in_shard],
            values[:, in_shard],
        )
    hash_map = MappedHashMap(layout, str(tmp_path))
    assert np.array_equal(hash_map.find(hashes[::-1]), values.T[::-1])
    assert not hash_map.find(
        np.append(missing_hashes, np.array([0, 2**64 - 1], dtype=np.uint64))
    ).any()


def test_cache_fetches_shards_lazily_and_only_once(tmp_path):
    layout = HashMapLayout("numbers", 3, 1, whole_hashes=True)
    cache_dir = tmp_path / "cache"
    origin = (LocalFileSystem(), str(tmp_path))
    hashes = np.arange(3, dtype=np.uint64)
    for shard in range(3):
        layout.write(origin, shard, hashes[[shard]], np.array([[10 + shard]]))
    assert MappedHashMap(layout, str(cache_dir), origin).find(hashes[[1]]).tolist() == [
        [11]
    ]
    assert [file.name for file in cache_dir.iterdir()] == [layout.file_name(1)]

    missing_origin = LocalFileSystem(), str(tmp_path / "nowhere")
    assert MappedHashMap(layout, str(cache_dir), missing_origin).find(
        hashes[[1]]
    ).tolist() == [[11]]
