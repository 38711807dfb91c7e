"""Normalize ids, codes and labels. Trimming removes spaces only; tabs are preserved."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    length,
    lit,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)


def is_blank(text: Column | str) -> Column:
    """Return whether the string is null, empty or only spaces. The result is never null."""
    return coalesce(trim(text) == "", lit(True))


def upper(text: Column) -> Column:
    """Convert to uppercase using Unicode rules, regardless of the JVM locale."""
    return _change_case_invariant(F.upper, text)


def lower(text: Column) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the JVM locale."""
    return _change_case_invariant(F.lower, text)


def _change_case_invariant(
    change_case: Callable[[Column], Column], text: Column
) -> Column:
    """Convert case with a collation for non-ASCII text, or Spark would use the JVM locale."""
    invariant = change_case(collate(text, "UNICODE")).cast("binary").cast("string")
    return when(octet_length(text) == length(text), change_case(text)).otherwise(
        invariant
    )


def normalize_code(text: Column | str) -> Column:
    """Return the canonical form of a code or status: trimmed and uppercased."""
    return upper(trim(text))


def status_to_flag(status: Column | str, value: str = "active") -> Column:
    """Return whether the trimmed status equals ``value``, ignoring case. Null maps to false."""
    return lower(trim(status)).eqNullSafe(value.lower())


def normalize_header_name(name: Column) -> Column:
    """Strip surrounding whitespace, lowercase and replace remaining spaces with underscores."""
    return translate(lower(regexp_replace(name, r"(?U)\A\s+|\s+\z", "")), " ", "_")
