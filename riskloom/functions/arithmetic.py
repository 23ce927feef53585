"""Numeric helpers with the null handling that features and reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    greatest,
    lit,
    nullif,
    try_divide,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if either operand is null or the denominator is 0."""
    return try_divide(numerator, denominator)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def holds(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def double_literal(value: float) -> str:
    """Return a SQL expression for this exact double. A bare `0.5` would be parsed as a decimal."""
    return f"double('{value!r}')"


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def exceeds_tolerance(value: Column, expected: Column, tolerance: float) -> Column:
    """Check whether `value` differs from `expected` by more than `tolerance`.

    The tolerance is relative when `abs(expected)` exceeds 1, and absolute otherwise.
    """
    expected = expected.cast("double")
    return F.abs(value - expected) > tolerance * greatest(lit(1.0), F.abs(expected))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half up to two decimals.

    Returns null if `total` is 0. Rounding uses integer arithmetic because a double can't represent
    a tie such as 1.005 exactly.
    """
    return call_function("div", 20_000 * part + total, nullif(2 * total, lit(0))) / 100
