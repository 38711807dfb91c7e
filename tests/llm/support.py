"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

_VOCABULARY = list(
    map("".join, product("bdfklmnprst", "aeiou", "lnrs", ("a", "en", "é")))
)

# Names that collide with the operators' intermediate and output columns, and one that needs quoting.
CLASHING_COLUMNS = (
    *"key row document blob spans size weight words count rank score scores measures".split(),
    *"fingerprint cell host path rule verdict n_words n_tokens norm prompt start _salt a.b".split(),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate clean text of ``num_words`` words, with one sentence per line."""
    sampled_words = Random(seed).choices(_VOCABULARY, k=num_words)
    lines = (
        " ".join(sampled_words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and long texts, unusual characters, ties and duplicates."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, "One", "b"),
        (5, "Two  WORDS\n", "b"),
        (6, "\ufeffÉté İß 😀 a\u00a0b c\u2028d \x00 e\x1cf\r\nend", "é"),
        (7, generate_prose(1), "a"),
        (8, generate_prose(1), "b"),
        (9, generate_prose(2), None),
        (9, generate_prose(2), None),
        (10, generate_prose(3, 30_000), "a"),
        (11, "x" * 100_000, "b"),
        (12, generate_prose(4), "a"),
        (12, generate_prose(5), "a"),
        (None, generate_prose(6), "b"),
        (None, generate_prose(1), None),
        (-20, generate_prose(7), ""),
    ]


def make_df(
    spark, rows: list[tuple], schema: pa.Schema = SCHEMA, clashing: bool = False
):
    """Build a DataFrame from ``rows``, padding short rows with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CLASHING_COLUMNS if clashing else ():
        if name not in schema.names:
            table = table.append_column(
                name, pa.array(["extra"] * len(rows), pa.string())
            )
    return spark.createDataFrame(table)


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", physical_plan(df)))
