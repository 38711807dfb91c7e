"""Allow or block URLs using glob rules, all evaluated in a single pass over each canonical URL.

A canonical URL is a leading dot, the lowercase host and the path, e.g. ``.www.example.com/en/a``.
The dot lets ``*.example.com`` match that host and its subdomains, but not ``notexample.com``.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit, regexp_extract, translate

from lapsemart.llm.corpus import sanitize_text
from lapsemart.llm.globs import GlobSet, escape

ALLOW, BLOCK = "allow", "block"

# The automaton is shipped to every executor. This caps its masks at 64 MB for 256 distinct symbols.
MAX_RULE_CHARACTERS = 1_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns a verdict to canonical URLs matching any of its ``GlobSet`` patterns."""

    name: str
    verdict: str
    patterns: tuple[str, ...]


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path prefix), longest first. Hosts also match subdomains."""
    rules = []
    for verdict, host, path in sites:
        host_glob = f"*.{escape(host.lower())}"
        patterns = (
            (f"{host_glob}{escape(path)}**",)
            if path
            else (host_glob, f"{host_glob}/**")
        )
        rules.append(UrlRule(host + path, verdict, patterns))
    return sorted(rules, key=lambda rule: -len(rule.name))


# Keywords that indicate spam hosts, and extensions of non-text files.
_SPAM_WORDS = ("casino", "payday-loan", "pills", "porn", "viagra", "xxx")
_BINARY_EXTENSIONS = ("apk", "exe", "gif", "iso", "jpg", "mp3", "mp4", "png", "zip")

JUNK_RULES = (
    UrlRule(
        "spam host",
        BLOCK,
        tuple(f"*{w}*{path}" for w in _SPAM_WORDS for path in ("", "/**")),
    ),
    UrlRule(
        "binary file",
        BLOCK,
        tuple(f"*/**.{extension}" for extension in _BINARY_EXTENSIONS),
    ),
    UrlRule(
        "account page",
        BLOCK,
        ("**/login", "**/login/**", "**/cart/**", "**/wp-admin/**"),
    ),
)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, first matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path follows it, up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    URLs are never truncated. Rows are evaluated independently, so nulls in other columns, duplicate
    rows and empty input pass through. Existing columns with the four output names are overwritten.
    """
    patterns = [pattern for rule in rules for pattern in rule.patterns]
    if sum(map(len, patterns)) > MAX_RULE_CHARACTERS:
        raise ValueError(
            f"The rules' patterns have over {MAX_RULE_CHARACTERS} characters"
        )
    outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.patterns]
    outcome_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
    automaton = GlobSet(patterns)
    outcome_lookup = pa.array([(None, default), *outcomes], outcome_type)

    @arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        return outcome_lookup.take(automaton.first_match(urls.to_pylist()) + 1)

    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    classified = parsed.withColumn(
        "rule", match_rules(concat(lit("."), "host", "path"))
    )
    return classified.withColumns(
        {"verdict": col("rule.verdict"), "rule": col("rule.rule")}
    )
