"""Missing-value handling. The library always represents missing values as NULL, never NaN.

Spark aggregates ignore NULL but propagate NaN, so NaN is converted to NULL on input and after any
arithmetic that can produce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, when

from riskloom.functions.columns import column

# Strings that represent a missing value in text files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Placeholder used when missing values are treated as a separate category.
MISSING_CATEGORY = "nan"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with NULL in a floating-point column."""
    return nanvl(column(value), lit(None))


def null_to_zero(value: Column | str) -> Column:
    """Replace NULL with a zero of the column's numeric type."""
    return coalesce(column(value), lit(0))


def to_category_string(value: Column | str) -> Column:
    """Cast a value to string, mapping NULL to ``MISSING_CATEGORY``."""
    return coalesce(column(value).cast("string"), lit(MISSING_CATEGORY))


def token_to_null(text: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace strings that match a missing-value token with NULL."""
    text = column(text)
    return when(~text.isin(*tokens), text)
