"""Strict conversions between strings and numbers.

Spark's casts are more lenient than the input formats: they trim integers and accept literals
such as `inf` and `0x1p3`. Each conversion therefore validates the format first. Invalid input
becomes null and never raises, regardless of ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PADDING = r"[\x00-\x20]*"

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = rf"\A[+-]?(?:{_DECIMAL}|NaN|Infinity)\z"
VECTOR_CELL_PATTERN = (
    rf"\A{_PADDING}[+-]?(?:{_DECIMAL}[dDfF]?|NaN|Infinity){_PADDING}\z"
)

# 17 significant digits are enough to round-trip any double.
_DOUBLE_DIGITS = 17


def to_integer(text: Column, dtype: str = "int") -> Column:
    """Parse an optional sign and ASCII digits within the range of `dtype`, without trimming."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def to_double(text: Column) -> Column:
    """Parse a signed decimal with an optional exponent, `NaN` or `Infinity`, without trimming."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def to_vector_value(text: Column) -> Column:
    """Parse like `to_double`, but allow padding and type suffixes (`2d`, `.5f`) from exports."""
    return F.when(text.rlike(VECTOR_CELL_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check whether `value` is finite. False for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", value.cast("long"), F.lit(divisor).cast("long"))


def plain_decimal(value: Column) -> Column:
    """Format `value` as the shortest round-trip decimal without an exponent, such as `0.00001`."""
    candidates = F.array(
        *[
            F.format_string(f"%.{precision}e", F.abs(value))
            for precision in range(_DOUBLE_DIGITS)
        ]
    )
    exact_matches = F.filter(
        candidates, lambda text: text.try_cast("double") == F.abs(value)
    )
    shortest = F.get(
        F.transform(F.slice(exact_matches, 1, 1), _expand_scientific_notation), 0
    )
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(is_finite(value), F.concat(sign, shortest)).otherwise(
        value.cast("string")
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    int_len = F.substring_index(scientific, "e", -1).cast("int") + 1
    frac_len = F.length(digits) - int_len
    return (
        F.when(
            int_len <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -int_len), digits)
        )
        .when(frac_len <= 0, F.concat(digits, F.repeat(F.lit("0"), -frac_len)))
        .otherwise(F.concat_ws(".", F.left(digits, int_len), F.right(digits, frac_len)))
    )
