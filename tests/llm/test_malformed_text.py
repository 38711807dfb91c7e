"""Test that every operator treats invalid UTF-8 bytes as the Unicode replacement character."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lapsemart.llm import queries
from lapsemart.llm.secret_scan import redact_secrets
from tests.llm.support import make_df
from tests.support import row_multiset, tuples

BINARY_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.binary()})

# A deliberately malformed page. Its address and credential are fake.
MALFORMED_UTF8 = (
    b"http://caf\xe9.com/\xff <p>Write to a@b.org \xe2\x82 token=madeupmadeup \xf0 end"
)


def make_corpus(spark, text: bytes):
    return make_df(spark, [(1, text)], BINARY_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )


@pytest.fixture(scope="module")
def data_dirs(spark, tmp_path_factory) -> list[str]:
    """Return two data directories: one with the malformed text, one with invalid bytes replaced."""
    paths = []
    for text in (MALFORMED_UTF8, MALFORMED_UTF8.decode(errors="replace").encode()):
        data_dir = tmp_path_factory.mktemp("corpus")
        df = make_corpus(spark, text).coalesce(1)
        df.withColumn("source", lit("a")).write.parquet(f"{data_dir}/documents.parquet")
        pages = df.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
        pages.write.parquet(f"{data_dir}/pages.parquet")
        paths.append(str(data_dir))
    return paths


@pytest.mark.parametrize(
    "job",
    [
        "secret_findings",
        "url_verdicts",
        "personal_data_findings",
        "page_texts",
        "packed_documents",
    ],
)
def test_malformed_and_sanitized_text_give_same_result(spark, data_dirs, job):
    malformed, sanitized = (
        row_multiset(queries.JOBS[job](spark, data_dir).drop("url"))
        for data_dir in data_dirs
    )
    assert malformed == sanitized


def test_redacts_secret_in_malformed_text(spark):
    expected = MALFORMED_UTF8.decode(errors="replace").replace("madeupmadeup", "#")
    assert tuples(redact_secrets(make_corpus(spark, MALFORMED_UTF8), marker="#")) == [
        (1, expected)
    ]
