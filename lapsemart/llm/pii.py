"""PII detection using a conditional random field (CRF) over word-shape features.

The tagger labels every token of every text. It detects PII that regexes cannot match reliably, such
as names after a title, local phone numbers, mistyped card numbers and obfuscated addresses. Values
in four strict formats are also validated exactly and reported regardless of the tagger's output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from lapsemart.llm import crf
from lapsemart.llm.batches import text_slices
from lapsemart.llm.corpus import sanitize_text
from lapsemart.llm.word_shapes import WordShapeExtractor, Tokens

_MAX_TEXT_BYTES_IN_MEMORY = 2 << 20
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "valid": pa.bool_()}
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Tagger:
    """A trained BIO tagger. Label 0 is O; 2k + 1 and 2k + 2 are the B and I labels for kind k."""

    kinds: tuple[str, ...]
    model: crf.ChainModel

    def tag(
        self, texts: Sequence[str], extractor: WordShapeExtractor
    ) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by start offset."""
        tokens = extractor.tokenize(texts)
        labels = self.model.decode(tokens)
        kind_ids = (labels - 1) // 2
        is_continuation = (
            (labels > 0) & (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        )
        is_continuation[np.cumsum(tokens.line_lengths) - tokens.line_lengths] = False
        first_idx = np.flatnonzero((labels > 0) & ~is_continuation)
        last_idx = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        spans = [[] for _ in texts]
        span_cols = (
            tokens.texts[first_idx],
            kind_ids[first_idx],
            tokens.starts[first_idx],
            tokens.ends[last_idx],
        )
        for text_idx, kind_id, start, end in np.column_stack(span_cols).tolist():
            spans[text_idx].append((self.kinds[kind_id], start, end))
        return spans


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 5000, max_chars: int = 2000
) -> Tagger:
    """Train a tagger on rows of ``text`` labelled with ``spans`` of (kind, start, end).

    Uses at most ``max_examples`` distinct rows of up to ``max_chars`` characters, sampled by hash.
    Null spans and spans with a null field are ignored. If none remain, the tagger predicts nothing.
    """
    eligible_df = labelled_df.select(sanitize_text().alias("text"), "spans").filter(
        length("text") <= max_chars
    )
    examples = (
        eligible_df.distinct().orderBy(xxhash64("text", "spans")).take(max_examples)
    )
    annotations = [
        (text_idx, span["kind"], span["start"], span["end"])
        for text_idx, example in enumerate(examples)
        for span in example.spans or ()
        if span is not None and None not in tuple(span)
    ]
    kinds = tuple(sorted({kind for _, kind, _, _ in annotations}))
    tokens = WordShapeExtractor().tokenize([example.text for example in examples])
    return Tagger(
        kinds,
        crf.fit(
            tokens, _encode_bio_labels(tokens, annotations, kinds), 2 * len(kinds) + 1
        ),
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with the kind, start and end of each PII match in the full ``text``.

    Spans from ``find_validated_spans`` are marked ``valid``. Predicted spans are included unless
    fully covered by valid ones. Spans are sorted by kind (strict kinds first), then by start.

    Null or empty text has no spans. Rows are processed independently, so nulls in other columns,
    duplicate rows and empty input pass through. An existing ``spans`` column is overwritten.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, valid: boolean>>")
    def detect_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = WordShapeExtractor()
        for batch in batches:
            for texts in text_slices(batch, _MAX_TEXT_BYTES_IN_MEMORY):
                yield pa.array(
                    list(_detect_spans(texts, tagger, extractor)), pa.list_(_SPAN_TYPE)
                )

    return documents.withColumn("spans", detect_pii(sanitize_text()))


def find_validated_spans(text: str) -> list[Span]:
    """Return each strict format's leftmost non-overlapping matches that pass its validator."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_FORMATS.items()
        for match in pattern.finditer(text)
        if match.lastgroup != "skipped" and is_valid(match[0])
    ]


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


# If a run fails to match at its first character, it also fails at every later offset. Consuming it
# as "skipped" stops the regex engine from retrying each offset, which would take quadratic time.
_STRICT_FORMATS = {
    "email": (
        re.compile(
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
            r"|(?P<skipped>[A-Za-z0-9._%+-]{32,})"
        ),
        bool,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3}|(?P<skipped>))"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9]++)+"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda v: 8 <= len(_extract_digits(v)) <= 15,
    ),
}
STRICT_KINDS = tuple(_STRICT_FORMATS)


def _detect_spans(
    texts: pa.Array, tagger: Tagger, extractor: WordShapeExtractor
) -> Iterator[list[tuple]]:
    kind_order = [*STRICT_KINDS, *tagger.kinds]
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    texts = texts.to_pylist()
    for text, is_candidate, predicted in zip(
        texts, candidate_mask, tagger.tag(texts, extractor)
    ):
        spans = (
            [(*span, True) for span in find_validated_spans(text)]
            if is_candidate
            else []
        )
        if predicted:
            covered = np.zeros(len(text), dtype=bool)
            for _, start, end, _ in spans:
                covered[start:end] = True
            spans += [
                (kind, lo, hi, False)
                for kind, lo, hi in predicted
                if not covered[lo:hi].all()
            ]
        yield sorted(spans, key=lambda span: (kind_order.index(span[0]), *span[1:]))


def _encode_bio_labels(
    tokens: Tokens, annotations: list[tuple], kinds: Sequence[str]
) -> np.ndarray:
    labels = np.zeros(len(tokens.shapes), dtype=np.int64)
    for text_idx, kind, start, end in annotations:
        token_idx = np.arange(*np.searchsorted(tokens.texts, [text_idx, text_idx + 1]))
        span_token_idx = token_idx[
            (tokens.ends[token_idx] > start) & (tokens.starts[token_idx] < end)
        ]
        labels[span_token_idx] = 2 * kinds.index(kind) + 2
        labels[span_token_idx[:1]] -= 1
    return labels
