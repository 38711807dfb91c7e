"""Parse and aggregate monetary amounts as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    ltrim,
    raise_error,
    regexp_extract,
    trim,
    when,
)

MONEY_TYPE = "decimal(14,2)"
MONEY_TOTAL_TYPE = "decimal(24,2)"

_MAX_INTEGER_DIGITS = 12
_MANTISSA_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"\z"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE]([+-]?[0-9]++)\z"


def parse_money(text: Column | str, *, strict: bool = False) -> Column:
    """Parse decimal or scientific notation to two decimal places, rounding half away from zero.

    Blank input returns null. Non-numeric or out-of-range input also returns null, unless
    ``strict`` is set, in which case it fails the query.
    """
    number = trim(text)
    amount = when(number.rlike(_DECIMAL_PATTERN), number.try_cast(MONEY_TYPE)).when(
        number.rlike(_SCIENTIFIC_PATTERN), _parse_scientific(number)
    )
    if not strict:
        return amount
    parse_error = raise_error(format_string("Not an amount of money: '%s'", number))
    return when(number != "", coalesce(amount, parse_error))


def _parse_scientific(number: Column) -> Column:
    """Handle extreme exponents by counting digits, since a cast would expand or reject them."""
    integer, fraction, exponent = (
        regexp_extract(number, _SCIENTIFIC_PATTERN, n) for n in (1, 2, 3)
    )
    num_digits = length(ltrim(concat(integer, fraction), lit("0")))
    int_digits = num_digits - length(fraction) + exponent.try_cast("double")
    is_zero = (num_digits == 0) | (int_digits < -2)
    may_fit = int_digits <= _MAX_INTEGER_DIGITS
    return when(is_zero, lit(0).cast(MONEY_TYPE)).when(
        may_fit, number.try_cast(MONEY_TYPE)
    )


def zero_if_null(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``MONEY_TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))
