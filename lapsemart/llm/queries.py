"""Jobs that run each operator on a full table in a data directory, with production parameters.

Results are compact reports that summarize spans and token ids as counts and digests.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2, size, when

from lapsemart.llm import (
    kneser_ney,
    mixing,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    url_filter,
)
from lapsemart.llm.corpus import read_corpus
from lapsemart.llm.neighbours import nearest_neighbours
from lapsemart.llm.pii_examples import generate_labelled_examples
from lapsemart.llm.spans import count_spans, format_spans
from lapsemart.llm.wrappers import extract_main_text

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Every token of a plain document contributes to the loss, so loss_tokens must be at least the
# sequence length.
SEQUENCE_LIMITS = packing.Limits(tokens=1024, segments=128, loss_tokens=1024)

# Crawl allow/block rules, as (verdict, host, path prefix).
SITE_POLICIES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    documents = read_corpus(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report secrets per document: counts and a digest of the base-rule spans, plus all spans."""
    findings_df = secret_scan.scan_secrets(
        read_corpus(spark, data_dir), ledger_dir=ledger_dir
    )
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _build_span_report(
        findings_df, kinds, F.filter("spans", lambda span: span.kind.isin(kinds))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule, and whether it is kept.

    The base rules (too short, repetitive) reuse the metrics, so the cascade runs only style rules.
    """
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    metrics_df = quality.with_text_metrics(
        quality.apply_quality_rules(documents, quality.STYLE_RULES)
    )
    base_failed = quality.is_too_short(metrics_df) | quality.is_repetitive(metrics_df)
    is_accepted = ~base_failed & col("rejected_by").isNull()
    verdict_cols = base_failed.alias("base_failed"), is_accepted.alias("kept")
    return metrics_df.select("doc_id", *quality.METRIC_COLUMNS, *verdict_cols)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, falling back to a ``junk_rule``."""
    site_rules = url_filter.build_site_rules(SITE_POLICIES)
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = url_filter.apply_url_rules(
        pages, [*site_rules, *url_filter.JUNK_RULES]
    )
    matched_rule = verdicts_df["rule"]
    is_site_rule = matched_rule.isin([r.name for r in site_rules])
    site_rule = when(is_site_rule, matched_rule)
    junk_rule = when(~is_site_rule, matched_rule)
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        junk_rule.alias("junk_rule"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the validated spans, plus all spans."""
    tagger = pii.train_tagger(generate_labelled_examples(spark))
    findings_df = pii.find_personal_data(read_corpus(spark, data_dir), tagger)
    return _build_span_report(
        findings_df, pii.STRICT_KINDS, F.filter("spans", lambda span: span.valid)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = read_corpus(spark, data_dir)
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(documents, weights, BUDGET_SHARE, MAX_PASSES)
    n_sampled_words = (col("size") * size("offsets")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a 20% holdout."""
    fold = crc32(col("doc_id").cast("string")) % 5
    documents = read_corpus(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = kneser_ney.train_model(documents.filter("NOT held_out"), order=3)
    return kneser_ney.score_documents(
        documents.select("doc_id", "held_out", "text"), model
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within the packed 1,024-token sequences."""
    return pack_documents(read_corpus(spark, data_dir)).drop("ids")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ``ids`` and their CRC-32.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.pack_examples(documents, tokenizer_path, SEQUENCE_LIMITS)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _build_span_report(
    findings_df: DataFrame, kinds: Sequence[str], base_spans: Column
) -> DataFrame:
    return findings_df.select(
        "doc_id",
        *(count_spans(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        simhash_groups,
        secret_findings,
        quality_verdicts,
        url_verdicts,
        personal_data_findings,
        embedding_neighbours,
        source_mix,
        page_texts,
        language_model_scores,
        packed_documents,
    )
}
