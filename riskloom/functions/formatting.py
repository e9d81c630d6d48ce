"""Format doubles to six decimal places, exactly matching C's ``%f`` output.

This requires rounding the exact binary value half to even. Spark's ``format_string``,
``format_number`` and decimal casts all start from the double's shortest round-trip decimal
representation, so they differ near ties and in the trailing digits of large values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    concat,
    expr,
    floor,
    get,
    isnan,
    lit,
    log2,
    lpad,
    ltrim,
    right,
    rint,
    sequence,
    signum,
    transform,
    when,
)

from riskloom.functions.columns import column

_MILLION = 1e6
_LIMB_DIGITS = 18
_LIMB = 10**_LIMB_DIGITS


def format_six_decimals(value: Column | str) -> Column:
    """Format a double as fixed-point without digit grouping, or as ``inf``, ``-inf`` or ``nan``.

    Negative values that round to zero keep their sign; zero itself is unsigned.
    """
    value = column(value)
    scaled = value * _MILLION
    rounded = rint(scaled)
    # The multiplication error is under one ULP, which can move the product onto a rounding tie but
    # never past one. The nearest integer is therefore correct unless the product is exactly a tie.
    use_fast_path = F.abs(scaled).between(1.0, 2.0**52) & (
        F.abs(scaled - rounded) < 0.5
    )
    fallback = concat(
        when(value < 0, "-").otherwise(""), _format_magnitude(F.abs(value))
    )
    return when(use_fast_path, _format_millionths(rounded)).otherwise(fallback)


def round_six_decimals(value: Column | str) -> Column:
    """Round a double to the value obtained by parsing its ``format_six_decimals`` output."""
    value = column(value)
    magnitude = F.abs(value)
    millionths = (magnitude - magnitude % 1) * _MILLION + _exact_millionths(
        magnitude % 1
    )
    # At 2^33 and above, adjacent doubles are more than 1e-6 apart, so they round-trip unchanged.
    return when(magnitude < 2.0**33, signum(value) * millionths / _MILLION).otherwise(
        value
    )


def _format_millionths(millionths: Column) -> Column:
    return (millionths.cast("long") * expr("0.000001BD")).cast("string")


def _format_magnitude(magnitude: Column) -> Column:
    """Format any non-negative double, handling its integer and fractional parts separately."""
    millionths = _exact_millionths(magnitude % 1)
    integer_part = floor(magnitude) + (millionths == _MILLION).cast("long")
    return (
        when(
            magnitude < 2.0**62,
            concat(integer_part, right(_format_millionths(millionths), lit(7))),
        )
        .when(
            magnitude < math.inf,
            concat(_format_large_integer(magnitude), lit(".000000")),
        )
        .when(magnitude == math.inf, "inf")
        .when(isnan(magnitude), "nan")
    )


def _exact_millionths(fraction: Column) -> Column:
    """Round ``fraction * 1e6`` to the nearest integer as if the product were exact.

    Splitting the fraction at single precision lets both parts be multiplied exactly (Dekker, 1971).
    This recovers the product's rounding error, whose sign breaks an apparent tie.
    """
    scaled = fraction * _MILLION
    high_part = fraction.cast("float").cast("double")
    error = (high_part * _MILLION - scaled) + (fraction - high_part) * _MILLION
    return rint(when(scaled % 1 == 0.5, scaled + signum(error) / 4).otherwise(scaled))


def _format_large_integer(magnitude: Column) -> Column:
    """Format a double too large for a long by repeatedly doubling its mantissa in 18-digit limbs."""
    # A 56-bit mantissa is still an integer and fits in one limb, even if log2 is off by one.
    exponent = floor(log2(magnitude)) - 55
    mantissa = (magnitude / F.pow(2.0, exponent)).cast("long")

    def multiply_by_two(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            carry = when(get(limbs, index + 1) >= _LIMB // 2, 1).otherwise(0)
            return limb * 2 % _LIMB + carry

        return transform(limbs, double_with_carry)

    # Eighteen limbs are enough for the 309 digits of the largest double.
    initial_limbs = array_append(array_repeat(lit(0).cast("long"), 17), mantissa)
    limbs = aggregate(sequence(lit(1), exponent), initial_limbs, multiply_by_two)
    padded = transform(limbs, lambda limb: lpad(limb.cast("string"), _LIMB_DIGITS, "0"))
    return ltrim(array_join(padded, ""), lit("0"))
