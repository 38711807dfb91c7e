"""Expressions over arrays of (kind, start, end) spans: 0-based code point offsets, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lapsemart.llm.corpus import bind_once

_UTF32_MARK = "\ufeff".encode("utf-32-be")


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent spans with a single placeholder."""
    valid_text = make_valid_utf8(text)
    gaps = bind_once(spans, lambda spans: _find_gaps(spans, length(valid_text)))

    # UTF-32 is fixed-width, so slicing out a gap does not scan the preceding text. The decoder
    # strips a leading byte-order mark (BOM), so prepend one to preserve any BOM in the gap itself.
    def extract_gap_text(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(utf32, 4 * gap.start + 1, 4 * (gap.end - gap.start))
        return decode(concat(lit(_UTF32_MARK), gap_bytes), "UTF-32")

    parts = bind_once(
        encode(valid_text, "UTF-32"),
        lambda utf32: transform(gaps, lambda gap: extract_gap_text(utf32, gap)),
    )
    return when(size(spans) > 0, array_join(parts, placeholder)).otherwise(text)


def _find_gaps(spans: Column, text_length: Column) -> Column:
    """Return the ranges not covered by any span. The leading and trailing gaps may be empty."""
    # With starts and ends sorted independently, each gap runs from an end to the next start.
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(sort_array(spans["start"]), text_length)
    return F.filter(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        ),
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == size(spans)),
    )
