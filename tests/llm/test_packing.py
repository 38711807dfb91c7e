"""Tests that token ids match the reference tokenizer and packed sequences respect their limits."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsemart.llm import queries
from lapsemart.llm.packing import Limits, assemble_sequences, pack_examples, pack_bins
from lapsemart.llm.tokens import Encoder
from tests.llm.support import (
    make_df,
    edge_case_rows,
    physical_plan,
    generate_prose,
    collect_records,
)
from tests.support import read_source_rows


def vocabulary_path(file_name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = vocabulary_path(request.param)
    return Encoder(path), Tokenizer.from_file(path)


def group_and_validate_sequences(
    segments: list[dict], limits: Limits
) -> list[list[dict]]:
    """Group segments by sequence, asserting that each sequence is contiguous and within limits."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        sequences[segment["sequence_id"]].append(segment)
    for sequence in sequences.values():
        *offsets, length = accumulate(
            (segment["length"] for segment in sequence), initial=0
        )
        assert [segment["offset"] for segment in sequence] == offsets
        assert length <= limits.tokens and len(sequence) <= limits.segments
        assert (
            sum(segment.get("loss_tokens", 0) for segment in sequence)
            <= limits.loss_tokens
        )
    return list(sequences.values())


TEXT_FRAGMENTS = [*" \n\t\u00a0\u0085\u2003\u3000\x1c<.é語😀7"]
TEXT_FRAGMENTS += [" ", "  ", "'s", " the", "ing", "<|endoftext|>"]


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=8
    )
)
def test_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_tokenizer_on_full_vocabulary_and_random_unicode(encoders):
    encoder, tokenizer = encoders
    rng = Random(0)
    characters = [chr(code) for code in range(0x20000) if code >> 11 != 27]
    texts = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    texts += ["'s a".join(rng.choices(characters, k=50)) for _ in range(1000)]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        e.ids for e in expected
    ]


def test_packs_every_sample_token_once_with_little_padding(spark, sample_dir, ids_of):
    packed_df = queries.packed_documents(spark, sample_dir)
    segments = collect_records(packed_df)
    packed_counts = Counter()
    tokens_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_source_rows(sample_dir, "documents")
    }
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        doc_tokens, start = (
            tokens_by_doc[segment["doc_id"]],
            packed_counts[segment["doc_id"]],
        )
        segment_tokens = np.array(
            doc_tokens[start : start + segment["length"]], dtype="<u4"
        )
        assert (segment["start"], segment["doc_tokens"]) == (start, len(doc_tokens))
        assert segment["ids_crc32"] == zlib.crc32(segment_tokens.tobytes())
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() >= 0.98 * 1024 * len(
        group_and_validate_sequences(segments, queries.SEQUENCE_LIMITS)
    )
    assert "Exchange" not in physical_plan(packed_df)


def test_edge_case_rows_are_recoverable_from_segments(spark, ids_of, as_on_a_cluster):
    documents_df = make_df(spark, edge_case_rows(), clashing=True)
    limits = Limits(64, 3, 64)
    segments = collect_records(
        pack_examples(documents_df, vocabulary_path(), limits, end_id=9, window=50)
    )
    group_and_validate_sequences(segments, limits)
    expected = Counter(
        (doc_id, start, np.array(doc_tokens[start : start + 64], dtype="<u4").tobytes())
        for doc_id, text, _ in edge_case_rows()
        for doc_tokens in [[*ids_of(text), 9]]
        for start in range(0, len(doc_tokens), 64)
    )
    assert Counter((s["doc_id"], s["start"], s["ids"]) for s in segments) == expected
    assert collect_records(pack_examples(make_df(spark, []), vocabulary_path())) == []


def test_instructions_respect_all_limits_and_split_only_when_oversized(spark, ids_of):
    # Synthetic answers, with synthetic prompts in the "source" column.
    rng = Random(0)
    limits = Limits(tokens=256, segments=4, loss_tokens=100)
    lengths = ((rng.randint(0, 30), rng.randint(0, 50)) for _ in range(300))
    rows = [
        (n, generate_prose(n, answer_len), generate_prose(-n, prompt_len))
        for n, (answer_len, prompt_len) in enumerate(lengths)
    ]
    rows += [(300, generate_prose(1, 150), generate_prose(2, 150)), (301, None, None)]
    packed_df = pack_examples(
        make_df(spark, rows), vocabulary_path(), limits, prompt="source"
    )
    segments = sorted(collect_records(packed_df), key=lambda segment: segment["start"])
    group_and_validate_sequences(segments, limits)
    for doc_id, answer, prompt in rows:
        doc_segments = [segment for segment in segments if segment["doc_id"] == doc_id]
        token_ids = np.frombuffer(
            b"".join(segment["ids"] for segment in doc_segments), "<u4"
        ).tolist()
        assert token_ids == [*ids_of(prompt), *ids_of(answer), 0]
        assert (
            sum(segment["loss_tokens"] for segment in doc_segments)
            == len(ids_of(answer)) + 1
        )
        assert (len(doc_segments) > 1) == (doc_id == 300)


def test_sequences_are_assembled_with_masks_and_padding(spark):
    # Synthetic answers, with synthetic prompts in the "source" column.
    rows = [
        (n, generate_prose(n, n % 9), generate_prose(-n, n % 5)) for n in range(60)
    ] + [(None, None, None)]
    rows.append((60, generate_prose(60, 40), None))
    limits = Limits(tokens=48, segments=3, loss_tokens=32)
    segments_df = pack_examples(
        make_df(spark, rows), vocabulary_path(), limits, prompt="source"
    )
    actual = {
        row.pop("sequence_id"): row
        for row in collect_records(assemble_sequences(segments_df, 48, 7))
    }

    expected = {}
    for sequence in group_and_validate_sequences(collect_records(segments_df), limits):
        tokens = [
            (
                token_id,
                segment_id,
                position >= segment["length"] - segment["loss_tokens"],
            )
            for segment_id, segment in enumerate(sequence, 1)
            for position, token_id in enumerate(
                np.frombuffer(segment["ids"], "<u4").tolist()
            )
        ]
        tokens += [(7, 0, False)] * (
            0 if len(tokens).bit_count() == 1 else 48 - len(tokens)
        )
        columns = dict(
            zip(("input_ids", "segment_ids", "loss_mask"), map(list, zip(*tokens)))
        )
        expected[sequence[0]["sequence_id"]] = columns | {
            "doc_ids": [s["doc_id"] for s in sequence]
        }
    assert actual == expected
    assert {32, 48} <= {len(row["input_ids"]) for row in actual.values()}
    assert collect_records(assemble_sequences(segments_df.limit(0))) == []


def test_complementary_demands_share_a_bin():
    # Packing by size alone would put the two largest items in one bin and the others in one each.
    demands = np.array([(50, 1, 5), (50, 1, 5), (45, 1, 45), (45, 1, 45)] * 10)
    bins, _ = pack_bins(demands, (100, 4, 50))
    assert len(set(bins)) == 20
