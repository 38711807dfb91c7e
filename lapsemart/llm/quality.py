"""Document quality filtering with a short-circuit rule cascade, using only Spark SQL expressions.

Each rule is profiled on a sample. Rules then run in descending order of rejections per unit of
time, and evaluation stops at the first rule that rejects a document. Rule order affects the cost,
but never whether a document is accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    java_method,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lapsemart.llm.corpus import WORD_PATTERN, bind_once, sanitize_text, split_words

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class TextMetrics:
    """Metric expressions over a text and its words, used to build quality rules."""

    text: Column
    words: Column

    @property
    def n_words(self) -> Column:
        return size(self.words).cast("long")

    @property
    def word_chars(self) -> Column:
        """Total length of all words, in code points."""
        return length(array_join(self.words, "")).cast("long")

    @property
    def n_symbols(self) -> Column:
        return self.count("[#*$%&|<>]")

    @property
    def lines(self) -> Column:
        """Non-blank lines of the text."""
        return F.filter(split(self.text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    @property
    def n_dup_lines(self) -> Column:
        """Number of non-blank lines that duplicate an earlier line."""
        return bind_once(self.lines, _count_duplicates).cast("long")

    @property
    def n_repeat_words(self) -> Column:
        """Number of words covered by a repeated trigram, including its first occurrence."""

        def build_window(start: Column) -> Column:
            words = (self.words[start + offset] for offset in range(_WINDOW_WORDS))
            return struct(concat_ws(" ", *words).alias("words"), start.alias("start"))

        # Sorting makes identical windows adjacent, which keeps this O(n log n) on long texts.
        starts = sequence(lit(0), size(self.words) - _WINDOW_WORDS)
        n_covered = bind_once(
            sort_array(transform(starts, build_window)),
            _count_words_in_repeated_windows,
        )
        return when(self.n_words > _WINDOW_WORDS, n_covered).otherwise(0).cast("long")

    def count(self, pattern: str) -> Column:
        return regexp_count(self.text, lit(pattern)).cast("long")


@dataclass(frozen=True)
class QualityRule:
    """A named condition on which a text is rejected. A null condition rejects nothing."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: QualityRule
    rejected_share: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def is_too_short(measures: TextMetrics | DataFrame) -> Column:
    return measures.n_words < 50


def is_repetitive(measures: TextMetrics | DataFrame) -> Column:
    return 100 * measures.n_repeat_words > 50 * measures.n_words


def _has_few_letters(text: TextMetrics) -> Column:
    non_alpha_words = F.filter(text.words, lambda word: ~word.rlike(r"\p{L}"))
    return 10 * size(non_alpha_words) > 3 * text.n_words


BASE_RULES = (
    QualityRule("too_short", is_too_short),
    QualityRule("repetitive", is_repetitive),
)

# Heuristics that distinguish menus, tables, markup and spam from whitespace-delimited prose.
STYLE_RULES = (
    QualityRule(
        "odd_word_length",
        lambda t: ~t.word_chars.between(2 * t.n_words, 12 * t.n_words),
    ),
    QualityRule("many_symbols", lambda t: 10 * t.n_symbols > t.n_words),
    QualityRule("few_letters", _has_few_letters),
    QualityRule("shouting", lambda t: 2 * t.count(r"\p{Lu}") > t.word_chars),
    QualityRule(
        "repeated_lines",
        lambda t: bind_once(
            t.lines, lambda lines: 2 * _count_duplicates(lines) > size(lines)
        ),
    ),
)

DEFAULT_RULES = BASE_RULES + STYLE_RULES

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` documents and rank them by rejections per cost.

    Ties preserve the input order. All rules tie on an empty DataFrame.
    """
    if not rules:
        raise ValueError("A cascade needs at least one rule")
    sample_df = documents.sample(
        fraction=min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )

    def profile_rule(rule: QualityRule, text: TextMetrics) -> Column:
        # Read the clock inside the task, since job overhead would dominate a rule's run time.
        clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        rejects = when(rule.rejects(text), 1).otherwise(0)
        return struct(
            clock.alias("start"), rejects.alias("rejects"), clock.alias("end")
        )

    trials = _bind_text_metrics(
        lambda text: array(*(profile_rule(rule, text) for rule in rules))
    )
    stats_df = (
        sample_df.select(posexplode(trials).alias("rule", "trial"))
        .groupBy("rule")
        .agg(avg("trial.rejects"), avg(col("trial.end") - col("trial.start")))
    )
    stats_by_rule = {rule_idx: stats for rule_idx, *stats in stats_df.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejection_per_cost)


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``rejected_by``: the first rule in the cascade that rejects the full text, or null.

    If several rules reject a document, the one reported can vary between runs.

    Null text is treated as empty, which is too short. Rows are evaluated independently, so nulls in
    other columns, duplicate rows and empty input pass through. An existing ``rejected_by`` column
    is overwritten.
    """
    return documents.withColumn(
        "rejected_by", first_rejection(plan_cascade(documents, rules))
    )


def drop_rejected(
    documents: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` accepts, with all columns unchanged."""
    return documents.filter(first_rejection(plan_cascade(documents, rules)).isNull())


def first_rejection(cascade: Sequence[RuleEstimate]) -> Column:
    """Return the name of the first rule that rejects ``text``, without evaluating later rules."""
    rules = [estimate.rule for estimate in cascade]
    return _bind_text_metrics(
        lambda text: coalesce(*(when(r.rejects(text), r.name) for r in rules))
    )


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add or overwrite ``METRIC_COLUMNS`` for each full text. All are 0 for null or empty text."""
    metrics = _bind_text_metrics(
        lambda text: struct(*(getattr(text, m).alias(m) for m in METRIC_COLUMNS))
    )
    metrics_df = documents.drop(*METRIC_COLUMNS).select(
        struct("*").alias("row"), metrics.alias("measures")
    )
    return metrics_df.select("row.*", "measures.*")


def _bind_text_metrics(build_expr: Callable[[TextMetrics], Column]) -> Column:
    """Split ``text`` into words once and reuse them for every metric in ``build_expr``."""
    return bind_once(
        split_words(sanitize_text()),
        lambda words: build_expr(TextMetrics(sanitize_text(), words)),
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window.words == prev_window.words) | (window.words == next_window.words)

    def get_word_positions(window: Column) -> Column:
        return sequence(window.start, window.start + (_WINDOW_WORDS - 1))

    repeated = F.filter(windows, is_repeated)
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))
