"""Column expressions for parsing delimited text.

Spark's CSV reader applies one header to all files and does not report line numbers for malformed
records, so file feeds are read as lines and split into fields with these expressions.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching time linear in the field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def lines_of(content: Column) -> Column:
    """Split UTF-8 file content on LF or CRLF, stripping any leading byte-order mark (BOM)."""
    return split(replace(_decode_content(content), lit("\r\n"), lit("\n")), "\n")


def first_non_empty_line(content: Column) -> Column:
    """Return the first non-empty line (see ``lines_of``) or null, without splitting the rest."""
    line = regexp_extract(
        _decode_content(content), r"(?s)\A(?:\r?\n)*+(.*?)(?:\r?\n|\z)", 1
    )
    return nullif(line, lit(""))


def _decode_content(content: Column) -> Column:
    data = content.cast("binary")
    has_bom = substring(data, 1, len(BOM_UTF8)) == lit(BOM_UTF8)
    return substr(data, when(has_bom, len(BOM_UTF8) + 1).otherwise(1)).cast("string")


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of untrimmed string fields.

    A field starting with a double quote may contain separators and escaped (doubled) quotes, and
    is unquoted. An unterminated quote extends to the end of the line. Other quotes are preserved.
    """
    escaped_sep = re.escape(separator)
    pattern = rf'{escaped_sep}((?:"{_QUOTED_CONTENT_PATTERN})?[^{escaped_sep}]*+)'
    quoted_fields = regexp_extract_all(concat(lit(separator), line), lit(pattern), 1)
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, escaped_sep)
    )


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def quoted_csv_line(fields: Column) -> Column:
    """Serialize a string array as a CSV line with every field quoted."""
    escaped = transform(fields, lambda field: replace(field, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","', ""), lit('"'))
