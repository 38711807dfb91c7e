"""Corpus table access and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if lambdas or branches reuse it."""
    return transform(array(expr), lambda value: func(value))[0]


def document_key(*columns: str) -> Column:
    """Build a null-safe composite key from ``doc_id``, the given columns and a text hash."""
    return struct("doc_id", *columns, xxhash64(sanitize_text()).alias("text_hash"))


def fetch_documents(documents: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join ``keys_df`` to the documents on ``key``, adding a ``document`` struct of all columns.

    Rows are deduplicated map-side before the shuffle, so heavy duplication does not cause skew.
    """
    # An implicit cast of the join key, even just for nullability, would shuffle the texts again.
    key = key.cast(keys_df.schema["key"].dataType)
    keyed_docs = documents.select(key.alias("key"), struct("*").alias("document"))
    return keyed_docs.dropDuplicates(["key"]).join(keys_df, "key")
