"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including any extra ones.

The first stage drops null or empty text, and the second deduplicates repeated rows. Null ids and
sources are treated as regular values. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lapsemart.llm import mixing, quality, queries, secret_scan, simhash
from lapsemart.llm.corpus import read_corpus
from lapsemart.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or duplicate documents to meet per-source targets. Copies keep the same id."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    plan = mixing.plan_mix(docs, weights, queries.BUDGET_SHARE, queries.MAX_PASSES)
    return mixing.mix_documents(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their ids and positions in the sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the checkpoint directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
