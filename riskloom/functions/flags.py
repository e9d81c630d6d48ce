"""Binary loan flags, encoded as 0/1 integers so that their mean is a proportion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, when

from riskloom.functions.columns import column
from riskloom.functions.missing import nan_to_null

# Credit bureau status value for a closed loan.
CLOSED = "Closed"


def open_flag(status: Column | str) -> Column:
    """Return 0 if the loan status is exactly ``Closed`` and 1 otherwise, including for NULL."""
    return when(column(status) == CLOSED, 0).otherwise(1)


def ends_in_future(end_day: Column | str) -> Column:
    """Return a filter equivalent to ``future_end_flag == 1`` that supports predicate pushdown."""
    return (column(end_day) > 0) & ~isnan(column(end_day))


def future_end_flag(
    end_day: Column | str, *, include_today: bool = False, missing: int | None = 0
) -> Column:
    """Return 1 if the loan ends after the application day (day 0) and 0 otherwise.

    ``include_today`` also flags day 0. ``missing`` is returned when the end day is NULL or NaN.
    """
    end_day = nan_to_null(end_day)
    is_future = end_day >= 0 if include_today else end_day > 0
    return coalesce(is_future.cast("int"), lit(missing))
