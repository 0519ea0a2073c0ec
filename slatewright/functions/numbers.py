"""Strict numeric parsing, and arithmetic that never yields NaN or infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts '5d', '1.5f', 'NaN' and hexadecimal strings, none of which is a valid price.
_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
# Fast path: nearly all values match this pattern and are guaranteed finite, which avoids a try_cast.
_SIMPLE_NUMBER = r"\A\d{1,15}+(?:\.\d*+)?+\z"

# Exact sums use decimals with this scale, except for terms whose magnitude is at least LARGE_VALUE_THRESHOLD.
DECIMAL_SCALE = 20
LARGE_VALUE_THRESHOLD = 1e15
_DECIMAL_TYPE = f"decimal(37,{DECIMAL_SCALE})"


def is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), value)


def is_number(text: Column) -> Column:
    """Check whether text is a finite decimal number, allowing padding, a sign and an exponent. Null for null input."""
    return text.rlike(_SIMPLE_NUMBER) | (
        text.rlike(_NUMBER) & is_finite(text.try_cast("double"))
    )


def to_number(text: Column) -> Column:
    """Parse text as a double, returning null unless it passes ``is_number``."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_id(text: Column) -> Column:
    """Parse a string of digits as a bigint, returning null for any other text or on overflow."""
    return F.when(text.rlike(r"\A\d++\z"), text.try_cast("bigint"))


def remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null on division by zero or overflow."""
    return finite_or_null(F.try_divide(numerator, denominator))


def array_sum(values: Column) -> Column:
    """Sum a numeric array in element order, so the result is deterministic."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def to_decimal(value: Column) -> Column:
    """Convert a double to the decimal given by its string representation; null beyond 17 integer digits."""
    return value.try_cast(_DECIMAL_TYPE)


def decimal_sum(values: Column) -> Column:
    """Return the exact, order-independent decimal sum of an array of doubles; null beyond 17 integer digits."""
    small_values = F.filter(values, lambda x: F.abs(x) < LARGE_VALUE_THRESHOLD)
    large_sum = to_decimal(_sum_large_values(values))
    return F.aggregate(
        small_values, large_sum, lambda acc, x: to_decimal(acc + to_decimal(x))
    )


def exact_sum(values: Column) -> Column:
    """Return the double nearest to ``decimal_sum``, even when the sum overflows the decimal type."""
    return F.coalesce(decimal_sum(values).cast("double"), _sum_large_values(values))


def _sum_large_values(values: Column) -> Column:
    """Sum the terms whose magnitude is at least ``LARGE_VALUE_THRESHOLD``.

    Uses doubly compensated summation (Priest, 1992), which is exact when the terms cancel.
    """

    def compensated_add(acc: Column, term: Column) -> Column:
        corrected = acc["error"] + term
        total = corrected + acc["total"]
        residual = (term - (corrected - acc["error"])) + (
            corrected - (total - acc["total"])
        )
        return F.struct(
            (total + residual).alias("total"),
            (residual - (total + residual - total)).alias("error"),
        )

    large_values = F.filter(values, lambda x: F.abs(x) >= LARGE_VALUE_THRESHOLD)
    largest_first = F.array_sort(
        large_values,
        lambda left, right: F.signum(F.abs(right) - F.abs(left)).cast("int"),
    )
    initial = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("error"))
    # Dividing by a power of two is exact and keeps the intermediate sums from overflowing.
    return (
        F.aggregate(
            largest_first, initial, lambda acc, term: compensated_add(acc, term / 1024)
        )["total"]
        * 1024
    )


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return F.try_divide(array_sum(values), F.array_size(values))
