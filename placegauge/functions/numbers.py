"""Parsing, clipping and exact arithmetic for numeric columns."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation with optional sign, point and exponent. A plain cast would also accept '0.7d' and 'NaN'.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Scores that differ by less than this are treated as equal.
TOLERANCE = 1e-9

# Reserves 8 of Spark's 38 digits of precision for intermediate sums and products.
_DECIMAL_TYPE = "decimal(30, 15)"


def parse_decimal(text: Column) -> Column:
    """Parse a string in decimal notation as a double, returning null if it is malformed or not finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column) -> Column:
    """Parse a whole number such as '2020' or '2020.0' as an int, returning null for anything else."""
    value = parse_decimal(text)
    return F.when(value == F.rint(value), value.try_cast("int"))


def parse_year(text: Column) -> Column:
    """Parse a string of exactly four digits as a year, returning null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def total(*terms: Column) -> Column:
    """Return the row-wise sum of the terms."""
    return reduce(operator.add, terms)


def round_for_ordering(value: Column | str) -> Column:
    """Round to six decimal places so that floating-point noise cannot affect sort order.

    Sorts evaluate this on every comparison, so it avoids Spark's ``round``, which converts through a decimal string.
    """
    return F.rint((F.col(value) if isinstance(value, str) else value) * 1e6) / 1e6


def evaluate_as_decimal(formula: Callable[..., Column], *values: Column) -> Column:
    """Evaluate a formula over doubles in decimal arithmetic so that floating-point error cannot affect ties.

    Constants in the formula must be integers or ``Decimal``. Values that overflow the decimal type fall back to
    double arithmetic; at that magnitude they have no meaningful fractional part.
    """
    decimal_result = formula(*(value.try_cast(_DECIMAL_TYPE) for value in values))
    return F.coalesce(decimal_result.cast("double"), formula(*values))
