"""Tests that the output of each corpus pipeline stage propagates to the next."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from lapsemart.sources.scratch import materialize
from tests.llm.support import (
    SCHEMA,
    make_df,
    edge_case_rows,
    generate_prose,
    collect_records,
)
from tests.llm.test_packing import vocabulary_path

DOCUMENT_SCHEMA = SCHEMA.append(pa.field("lang", pa.string())).append(
    pa.field("n_chars", pa.int64())
)

# Fake credential, used only for testing.
SECRET = "0123456789abcdef" * 2


def test_each_stage_handles_its_test_documents(spark):
    injected_rows = [
        (40, "### ".join(generate_prose(40).split()), "b"),
        (41, generate_prose(41, 3000), "b"),
        (42, generate_prose(41, 3000) + " Extra.", "a"),
        (43, f'{generate_prose(43)} token = "{SECRET}"', "c"),
    ]
    documents_df = make_df(
        spark, edge_case_rows() + injected_rows, DOCUMENT_SCHEMA, clashing=True
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = documents_df
        documents_df = materialize(stage(spark, documents_df, ""))
        assert documents_df.dtypes == input_df.dtypes
        stage_outputs.append(collect_records(documents_df))
    accepted_ids, deduplicated_ids, redacted_ids, mixed_ids = (
        [row["doc_id"] for row in rows] for rows in stage_outputs
    )

    assert set(accepted_ids) == {7, 8, 9, 10, 12, None, -20, 41, 42, 43}
    assert (
        Counter(deduplicated_ids)
        == Counter(redacted_ids)
        == Counter([7, 9, 10, 12, 12, None, -20, 41, 43])
    )
    assert all(
        SECRET not in r["text"] and r["n_chars"] == len(r["text"])
        for r in stage_outputs[2]
    )
    assert mixed_ids.count(43) == 2 and mixed_ids.count(10) == 1

    segments = collect_records(corpus_pipeline.STAGES[-1][1](spark, documents_df, ""))
    assert Counter(
        segment["doc_id"] for segment in segments if segment["start"] == 0
    ) == Counter(mixed_ids)
    token_ids = next(
        np.frombuffer(segment["ids"], "<u4")
        for segment in segments
        if segment["doc_id"] == 43
    )
    text = Tokenizer.from_file(vocabulary_path()).decode(token_ids[:-1].tolist())
    assert text == f'{generate_prose(43)} token = "[SECRET]"'


def test_pipeline_runs_end_to_end_on_sample_data(spark, tiny_dir):
    lengths = Counter()
    for segment in collect_records(corpus_pipeline.run(spark, tiny_dir)):
        lengths[segment["sequence_id"]] += segment["length"]
    assert max(lengths.values()) == 1024 and lengths.total() > 0.95 * 1024 * len(
        lengths
    )


def test_pipeline_runs_end_to_end_on_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
