"""Parsing, rounding and arithmetic on doubles."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    isnan,
    lit,
    rint,
    sqrt,
    try_add,
    when,
    zip_with,
)

# Rejects NaN, hexadecimal and suffixed values such as "5d", which a plain cast would accept.
_DECIMAL_CHARACTERS = r"^[0123456789.eE+-]+\z"

HALF_TOLERANCE = 1e-9
MW_TOLERANCE = 1e-6


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse trimmed text as a finite decimal with optional sign and exponent; null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_CHARACTERS) & is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so it does not propagate through sums and means."""
    return when(~isnan(value), value)


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even (banker's rounding).

    Floating-point error can move a mean slightly off an exact half, depending on the summation
    order across tasks. Snapping to the half first makes the result deterministic.
    """
    nearest_half = rint(value * 2) / 2
    snapped = when(
        F.abs(value - nearest_half) <= HALF_TOLERANCE, nearest_half
    ).otherwise(value)
    return rint(snapped).cast("long")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return call_function("div", dividend, lit(divisor))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def null_if_out_of_range(value: Column, low: int, high: int) -> Column:
    """Replace integers outside ``[low, high]`` with null, evaluating ``value`` only once.

    The range must contain zero. Each bound is shifted to the corresponding 64-bit limit, so
    out-of-range values overflow to null.
    """
    for shift in (-(2**63) - low, 2**63 - 1 - high):
        value = try_add(value, lit(shift)) - shift
    return value


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(lambda acc, x: acc + x, columns)


def array_sum(values: Column) -> Column:
    """Sum the elements of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two arrays of equal length."""
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
