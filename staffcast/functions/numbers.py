"""Numeric helpers for dirty data. Missing values are always null, and no function raises."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from staffcast.functions.text import quote_identifier

# Spark's cast also accepts "1d", "0x1p3" and "inf", so validate the string with a regex first.
_DECIMAL_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Infinity times 0 is NaN. The operand appears twice outside any branch, so subexpression
# elimination evaluates it once, in a separate method. That keeps the generated row loop small
# enough for the JVM to JIT-compile.
_FINITE_OR_NULL_SQL = "nanvl(({0}) * 0D + ({0}), NULL)"

_ROUNDING_SHIFT = 0.501

EPSILON = 1e-9
"""Tolerance below which differences are treated as floating-point error."""


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(_FINITE_OR_NULL_SQL.format(f"double({quote_identifier(column)})"))


def parse_number(column: str) -> Column:
    """Parse a string as a finite decimal number, ignoring surrounding whitespace; null if invalid.

    Most values are short digit strings. A fast path skips the regex for these, as matching would
    cost more than parsing.
    """
    quoted_column = quote_identifier(column)
    parse_sql = f"""
        CASE WHEN {quoted_column} != '' AND octet_length({quoted_column}) < 10
                  AND trim(LEADING '0123456789' FROM {quoted_column}) = ''
             THEN double(int({quoted_column}))
             WHEN {quoted_column} RLIKE r'{_DECIMAL_NUMBER}'
             THEN try_cast({quoted_column} AS double) END"""
    return F.expr(_FINITE_OR_NULL_SQL.format(parse_sql))


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide two columns, returning null if the divisor is 0 or the result is not finite."""
    return F.expr(
        _FINITE_OR_NULL_SQL.format(
            f"try_divide({quote_identifier(dividend)}, {quote_identifier(divisor)})"
        )
    )


def zero_if_null(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, number: acc + number)


def snap_to_zero(number: Column, tolerance: float = EPSILON) -> Column:
    return F.when(F.abs(number) < tolerance, 0.0).otherwise(number)


def round_stably(number: Column, decimals: int = 6) -> Column:
    """Round so that values that differ only by summation order become equal.

    Means of low-precision decimals often land exactly on a tie, where floating-point error would
    decide the rounding direction. The threshold is therefore slightly below 0.5. The result is
    never negative zero.
    """
    scale = 10.0**decimals
    shifted = number * scale + _ROUNDING_SHIFT
    # Spark's floor returns a bigint. Doubles that would overflow it have no fractional part anyway.
    return F.when(F.abs(shifted) < 2.0**53, F.floor(shifted)).otherwise(shifted) / scale


def round_array_stably(numbers: np.ndarray, decimals: int = 6) -> np.ndarray:
    """Round a NumPy array like `round_stably`, for use inside a task."""
    scale = 10.0**decimals
    return np.floor(numbers * scale + _ROUNDING_SHIFT) / scale


def logit(probability: Column) -> Column:
    """Return the log-odds, or null for a probability of 0 or 1."""
    return F.log(F.try_divide(probability, 1 - probability))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
