"""A small synthetic dataset used as the default training data for the PII tagger.

All names, addresses and numbers are generated from the templates below. Each line mixes filler
words, PII and hard negatives (non-PII values that resemble PII).
"""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Placeholders: # is a digit, ~ a number up to 255, & a hex digit, * a word and ^ a capitalized
# word. Each entry is (kind, value templates, context prefixes that may precede the value).
_PII_TEMPLATES = (
    (
        "email",
        ("*@*.*", "*.*@*.*", "*.##@*#.*.*", "*_*#@*-*.*", "^.^@*.*.*", "*+*@*.*"),
        ("",),
    ),
    ("email", ("* [at] * [dot] *", "*.* (at) *.*", "*[at]*.*"), ("",)),
    ("ip", ("~.~.~.~", "~.~.~.~", "&&&&:&&&:&&&&:&:&&&&:&&&&:&&:&&&&"), ("",)),
    (
        "card",
        ("#" * 16, "#### #### #### ####", "####-####-####-####"),
        ("", "", "", "card "),
    ),
    ("card", ("#### ###### #####", "#" * 15), ("Amex ", "card: ")),
    (
        "phone",
        ("+# (###) ###-####", "(###) ###-####", "###-###-####", "###.###.####"),
        ("",),
    ),
    (
        "phone",
        ("+## ## #### ####", "+" + "#" * 11, "+#-###-###-####"),
        ("", "", "call "),
    ),
    (
        "phone",
        ("###-####", "#" * 10, "### ### ####", "##### ######"),
        ("fax: ", "Tel. ", "call "),
    ),
    ("national_id", ("###-##-####",), ("", "SSN ", "social security number ")),
    ("person", ("^", "^ ^", "^ ^-^"), ("Mr. ", "Mrs ", "Dr. ", "Frau ")),
    ("person", ("^ ^",), ("Dear ", "Name: ", "my name is ")),
)
_NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "########",
        "#.#",
        "##.##",
        "#,###,###",
        "##%",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "(####)",
        "+#",
    ),
    *("#### ####", "####, ####, ####", "Version #.#", "version #.#.#", "#.##.#"),
    *(
        "ISBN ###-#-###-#####-#",
        "#" * 13,
        "&" * 32,
        '* = "' + "&" * 40 + '"',
        "*://*.*.*/*",
        "*.*",
    ),
    *(
        "@*",
        "* @ *",
        "(*)",
        "[#]",
        "^ ^",
        "^ ^ ^",
        "^. ^",
        "^: ^",
        "*-*",
        "^-^ #.#",
        "*#",
        "*_*",
    ),
    *("*.*", "*.^", "^.*", "*.*.*", "*/*", "*:*", "*-*-*", "order " + "#" * 10),
    *(
        "at",
        "at *",
        "At *",
        "at ^",
        "dot",
        "the name of",
        "Dear *",
        "card",
        "call *",
        "security",
    ),
)
_SUFFIXES = (
    *[""] * 20,
    *",,,...",
    "?",
    "!!",
    ";",
    ":",
    " |",
    "***",
    "###",
    "%%%",
    "$$$",
    '"',
)


def generate_labelled_examples(
    spark: SparkSession, lines: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate rows of synthetic ``text`` labelled with PII ``spans`` of (kind, start, end)."""
    rng = Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    table = pa.Table.from_pylist([_generate_example(rng) for _ in range(lines)], schema)
    return spark.createDataFrame(table)


def _generate_example(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 12)):
        draw = rng.random()
        if draw < 0.17:
            kind, templates, prefixes = rng.choice(_PII_TEMPLATES)
            text += rng.choice(prefixes)
            value = _fill_template(rng.choice(templates), rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        else:
            template = rng.choice(_NON_PII_TEMPLATES if draw < 0.4 else "****^")
            value = _fill_template(
                " ".join([template] * (6 if draw < 0.18 else 1)), rng
            )
        text += value + rng.choice(_SUFFIXES) + " "
    has_name = any(span["kind"] == "person" for span in spans)
    use_uppercase = rng.random() < 0.1 and not has_name
    return {"text": text.upper() if use_uppercase else text, "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "&": lambda: rng.choice(string.hexdigits[:16]),
        "*": generate_word,
        "^": lambda: rng.choice(string.ascii_uppercase) + generate_word(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
