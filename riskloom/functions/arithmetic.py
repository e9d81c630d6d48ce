"""Division and aggregate expressions with consistent handling of zero divisors and NULLs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, try_divide, when

from riskloom.functions.columns import column
from riskloom.functions.missing import nan_to_null, null_to_zero


def ratio(
    dividend: Column | str, divisor: Column | str, *, infinite: bool = True
) -> Column:
    """Return ``dividend / divisor``, where x/0 is infinity with the sign of x and 0/0 is NULL.

    Debt against zero credit is a meaningful signal and must not count as a missing value when
    sparse features are pruned. With ``infinite=False``, division by zero always returns NULL.
    """
    dividend = column(dividend)
    divisor = column(divisor)
    quotient = try_divide(dividend, divisor)
    if infinite:
        quotient = when(divisor == 0, dividend * math.inf).otherwise(quotient)
    return nan_to_null(quotient)


def is_infinite(value: Column | str) -> Column:
    """Return whether the value is positive or negative infinity."""
    return F.abs(column(value)) == math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with NULL."""
    value = column(value)
    return when(F.abs(value) < math.inf, value)


def mean(value: Column | str) -> Column:
    """Average the non-NULL values, returning NULL instead of NaN (e.g. for inf + -inf)."""
    return nan_to_null(avg(column(value)))


def total(value: Column | str) -> Column:
    """Sum the values with NULL treated as 0, returning NULL instead of NaN (e.g. inf + -inf)."""
    return nan_to_null(F.sum(null_to_zero(value)))


def share(condition: Column) -> Column:
    """Return the fraction of rows matching ``condition``, ignoring rows where it is NULL."""
    return avg(condition.cast("int"))


def count_or_null(condition: Column) -> Column:
    """Count the rows matching ``condition``, returning NULL if there are none."""
    return F.sum(when(condition, 1))
