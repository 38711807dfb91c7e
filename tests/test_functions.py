"""Tests for column expressions, checked against Python's decimal and CSV parsers.

The malformed numbers and lines are synthetic test data.
"""

from __future__ import annotations

import csv
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from lapsemart.functions.dates import build_date_dimension, month_key, utc_day
from lapsemart.functions.delimited import lines_of, quoted_csv_line, split_fields
from lapsemart.functions.money import parse_money
from lapsemart.functions.text import (
    is_blank,
    normalize_code,
    normalize_header_name,
    status_to_flag,
)
from tests.support import session_settings, utc


def evaluate(spark, column_func, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_func(col("value"))).toArrow().column(0).to_pylist()


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(1, max_length + 1)
    return ["".join(chars) for n in lengths for chars in product(alphabet, repeat=n)]


def test_parse_money_rounds_half_away_from_zero_and_nulls_invalid_input(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " 1e3 ": "1000.00",
        "999999999999.994": "999999999999.99",
        "0.00499999999999999999999999999999999999999999": "0.00",
        "0" * 60 + "7": "7.00",
        "5e-3": "0.01",
        "0e99999999999": "0.00",
        "1e-99999999999": "0.00",
        "1e-999999999": "0.00",
        "1" + "0" * 60 + "e-58": "100.00",
        "0." + "0" * 60 + "1e62": "10.00",
        "1e" + "0" * 30 + "2": "100.00",
    } | dict.fromkeys(
        [
            "",
            " ",
            "NaN",
            "Infinity",
            "1,000",
            "999999999999.995",
            "1e999999999",
            "1\n",
            "\t1",
            "١",
        ]
    )
    amounts = evaluate(spark, parse_money, list(expected))
    assert dict(zip(expected, amounts)) == {
        text: amount and Decimal(amount) for text, amount in expected.items()
    }


def test_parse_money_matches_python_decimal_on_all_short_strings(spark):
    def reference_parse(text: str) -> Decimal | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        amount = Decimal(text)
        return (
            amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(amount) < 10**12
            else None
        )

    inputs = generate_all_strings("015.e+- ", 5)
    assert evaluate(spark, parse_money, inputs) == [
        reference_parse(text) for text in inputs
    ]


def test_strict_parse_money_raises_on_invalid_input_but_allows_blanks(spark):
    def parse_strict(column):
        return parse_money(column, strict=True)

    assert evaluate(spark, parse_strict, ["2", " ", None]) == [Decimal(2), None, None]
    with pytest.raises(PySparkException, match="Not an amount of money: 'N/A'"):
        evaluate(spark, parse_strict, ["2", "N/A"])


@pytest.mark.parametrize("separator", [",", "|"])
def test_split_fields_matches_python_csv_on_all_short_lines(spark, separator):
    lines = generate_all_strings(f'a "{separator}', 7)
    expected = [next(csv.reader([line], delimiter=separator)) for line in lines]
    assert (
        evaluate(spark, lambda line: split_fields(line, separator), lines) == expected
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    fields = evaluate(
        spark, lambda line: split_fields(line, ","), ['"' + 'x,""' * 100_000 + '",y']
    )
    assert fields == [['x,"' * 100_000, "y"]]


def test_quoted_csv_line_round_trips(spark):
    records = [["a", "", ' "q" ', "x,y"], ['"', '","', "é\t"]]
    assert list(csv.reader(evaluate(spark, quoted_csv_line, records))) == records


def test_only_lf_and_crlf_are_line_terminators(spark):
    contents = ["\ufeffa\r\nb\rc\n\r\r\n\ufeff", "", "é"]
    assert evaluate(spark, lines_of, contents) == [
        ["a", "b\rc", "\r", "\ufeff"],
        [""],
        ["é"],
    ]


def test_trimming_removes_spaces_but_not_tabs(spark):
    inputs = [None, "", "  ", "\t", " méd ", " ACTIVE", "active\t"]
    assert evaluate(spark, is_blank, inputs) == [True] * 3 + [False] * 4
    codes = evaluate(spark, normalize_code, inputs)
    assert codes == [None, "", "", "\t", "MÉD", "ACTIVE", "ACTIVE\t"]
    assert evaluate(spark, status_to_flag, inputs) == [False] * 5 + [True, False]


def test_case_conversion_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert evaluate(spark, normalize_code, ["médical", "medical"]) == [
            "MÉDICAL",
            "MEDICAL",
        ]
        assert evaluate(spark, normalize_header_name, ["\xa0Réf  ID\t"]) == ["réf__id"]
    finally:
        locale_class.setDefault(original_locale)


def test_date_dimension_covers_three_full_years(spark):
    rows_by_date_key = {
        row.date_key: row for row in build_date_dimension(spark).collect()
    }
    assert len(rows_by_date_key) == 1096
    assert sum(row.is_weekend for row in rows_by_date_key.values()) == 312
    assert tuple(rows_by_date_key[20240229]) == (
        20240229,
        date(2024, 2, 29),
        2024,
        2,
        "February ",
        False,
    )
    with pytest.raises(ValueError, match="after the last day"):
        build_date_dimension(spark, date(2024, 1, 2), date(2024, 1, 1))


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        utc(2025, 3, 1),
        utc(2025, 2, 28, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 12),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert evaluate(spark, utc_day, timestamps) == [ts.date() for ts in timestamps]


def test_month_key_is_null_for_invalid_year_or_month(spark):
    date_keys = [20250230, 19000101, 20251301, 0, -20250101, 2**62, None]
    assert evaluate(spark, month_key, date_keys) == [202502, 190001] + [None] * 5
