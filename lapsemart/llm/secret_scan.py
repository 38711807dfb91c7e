"""Incremental secret scanning across all file versions, using only Spark SQL expressions.

Each text (blob) is keyed by its SHA-256, and each rule is versioned by a hash of its definition.
The ledger is an append-only Parquet directory recording which rule versions have scanned each blob
and their findings. A scan processes only new (blob, rule version) pairs, then joins all findings
back to every path.

The ledger stores offsets, never secret values. Each scan appends a subdirectory of self-contained
rows, so the ledger stays consistent after interrupted or concurrent scans.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from lapsemart.llm.corpus import sanitize_text
from lapsemart.llm.spans import redact
from lapsemart.operators.skew import is_broadcastable, skew_aware_join
from lapsemart.sources.filesystem import Folder
from lapsemart.sources.scratch import materialize, materialize_with_count, scratch_path

_LEDGER_SCHEMA = (
    "blob binary, versions array<string>, "
    "findings array<struct<version: string, start: int, end: int, secret_start: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that checks the leftmost non-overlapping matches of a Java regex.

    Capture group ``group`` is reported as a secret if it has at least ``min_length`` characters.
    The group must end where the match ends, and matches must be non-empty. Texts that do not
    contain the literal ``hint`` are skipped without running the regex.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""

    @property
    def version(self) -> str:
        """Hash that changes whenever the rule definition or the ledger schema changes."""
        definition = json.dumps([_LEDGER_SCHEMA, *astuple(self)])
        return hashlib.sha256(definition.encode()).hexdigest()[:16]


# Credential assignments, cloud access keys and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}", hint="AKIA"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,31}-----",
        hint="PRIVATE KEY",
    ),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=".eyJ"
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", hint="_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, hint="://"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    file_versions: DataFrame,
    path: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Return each row's ``path`` columns and the ``spans`` of the secrets in its full ``text``.

    Each span holds the ``kind``, ``start`` and ``end`` of the full match, plus ``secret_start``,
    where the secret value begins. Spans are sorted by start, then by rule order. If ``ledger_dir``
    is omitted, the scan creates a temporary ledger that lasts for the application's lifetime.

    Null text is treated as empty and has no spans. Null paths and duplicate rows are preserved.
    Other columns are ignored, and empty input returns no rows.
    """
    hashed_df = materialize(
        file_versions.select(struct(*path).alias("path"), _blob_hash())
    )
    spans = _scan_incrementally(
        file_versions, hashed_df.select("blob"), rules, ledger_dir
    )
    findings_df = skew_aware_join(hashed_df, spans, ["blob"])
    return findings_df.select("path.*", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    ledger_dir: str | None = None,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

    In an assignment only the value is redacted, and overlapping secrets share one marker. Text
    without secrets, including null text, is unchanged.
    """
    blobs = materialize(documents.select(_blob_hash()))
    spans = _scan_incrementally(documents, blobs, rules, ledger_dir)
    hashed_df = documents.select(struct("*").alias("document"), _blob_hash())
    secret_spans = transform(
        "spans", lambda span: span.withField("start", span.secret_start)
    )
    redacted_text = redact(col("document.text").cast("string"), secret_spans, marker)
    redacted_doc = col("document").withField("text", redacted_text).alias("document")
    return (
        skew_aware_join(hashed_df, spans, ["blob"], skew_of=blobs)
        .select(redacted_doc)
        .select("document.*")
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with its rule ``versions`` and ``findings``."""
    paths = [ledger_dir] if Folder(spark, ledger_dir).has("") else []
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*paths, recursiveFileLookup=True)


def _blob_hash() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("blob")


def _scan_incrementally(
    texts: DataFrame,
    blobs: DataFrame,
    rules: Sequence[SecretRule],
    ledger_dir: str | None,
) -> DataFrame:
    """Update the ledger and return the ``spans`` of each blob that has findings."""
    if not rules:
        raise ValueError("A scan needs at least one rule")
    spark = texts.sparkSession
    rules = list(dict.fromkeys(rules))
    ledger_dir = ledger_dir or scratch_path(spark)
    unscanned_df, n_unscanned = materialize_with_count(
        _find_unscanned_blobs(blobs, read_ledger(spark, ledger_dir), rules)
    )
    if n_unscanned:
        _scan(_with_texts(unscanned_df, texts), rules).write.parquet(
            f"{ledger_dir}/{uuid4().hex}"
        )
    return materialize(_get_current_spans(read_ledger(spark, ledger_dir), rules))


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs not yet scanned by every rule, with their pending rule ``versions``."""
    scanned_df = ledger.groupBy("blob").agg(
        flatten(collect_list("versions")).alias("seen")
    )
    required_versions = lit([rule.version for rule in rules])
    pending_versions = coalesce(
        array_except(required_versions, "seen"), required_versions
    ).alias("versions")
    unscanned_df = (
        blobs.distinct()
        .join(scanned_df, "blob", "left")
        .select("blob", pending_versions)
    )
    return unscanned_df.filter(size("versions") > 0)


def _with_texts(unscanned_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each unscanned blob to its text, deduplicating texts before the shuffle.

    For small increments, a broadcast semi join keeps already scanned texts out of the shuffle.
    """
    texts = texts.select(_blob_hash(), sanitize_text().alias("text"))
    if is_broadcastable(unscanned_df):
        texts = texts.join(broadcast(unscanned_df), "blob", "left_semi")
    return texts.dropDuplicates(["blob"]).join(unscanned_df, "blob")


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the blobs and return their ledger rows, preserving partitioning to avoid a shuffle."""
    matches = blobs.select(
        "blob", "versions", inline_outer(concat(*map(_extract_matches, rules)))
    )
    match_window = Window.partitionBy("blob", "version").orderBy("number")
    end = (
        F.sum("advance")
        .over(match_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
    )
    start = (col("end") - col("length")).alias("start")
    secret_start = (col("end") - col("secret_length")).alias("secret_start")
    finding = struct("version", start, "end", secret_start)
    findings = collect_list(when(col("is_secret"), finding)).alias("findings")
    return matches.withColumn("end", end).groupBy("blob", "versions").agg(findings)


def _extract_matches(rule: SecretRule) -> Column:
    """Extract a pending rule's matches as lengths and offsets from the previous match's end."""
    text, pattern = col("text"), lit(rule.pattern)
    match_parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("number"),
            (length(match.gap) + length(match.whole)).alias("advance"),
            length(match.whole).alias("length"),
            length(match.secret).alias("secret_length"),
            (length(match.secret) >= rule.min_length).alias("is_secret"),
        )

    is_pending = array_contains("versions", rule.version)
    has_match = is_pending & text.contains(rule.hint) & text.rlike(rule.pattern)
    return when(has_match, transform(match_parts, build_match_struct)).otherwise(
        array()
    )


def _get_current_spans(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return spans for the current rule versions. Stale findings remain in the ledger, unused."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("version")
    )
    findings_df = ledger.select("blob", inline("findings")).withColumn(
        "rule", rule_position.cast("int")
    )
    kinds = lit([rule.kind for rule in rules])

    def to_span(finding: Column) -> Column:
        kind = element_at(kinds, finding.rule).alias("kind")
        offsets = (
            finding[name].alias(name) for name in ("start", "end", "secret_start")
        )
        return struct(kind, *offsets)

    sorted_findings = sort_array(
        collect_set(struct("start", "rule", "end", "secret_start"))
    )
    spans = transform(sorted_findings, to_span)
    return findings_df.filter("rule > 0").groupBy("blob").agg(spans.alias("spans"))
