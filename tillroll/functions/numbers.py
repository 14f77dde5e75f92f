"""Exact arithmetic for reporting metrics."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

_CENT = Decimal("0.01")


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int = 21
) -> Column:
    """Divide integers or decimals exactly, rounding half away from zero to 2 decimal places.

    The numerator may have a scale of up to 6 and the denominator up to 3. The result is null if
    either is null or the denominator is 0.

    Doubles cannot represent ties such as 201 / 200 exactly. Decimal division also rounds, which can
    turn a value just below a tie into one; multiplying back detects and fixes this double rounding.
    """
    result_type = f"decimal({precision},2)"
    dividend = numerator.cast("decimal(33,6)")
    divisor = denominator.cast("decimal(26,3)")
    rounded = try_divide(dividend, divisor).cast(result_type)
    needs_correction = (F.abs(rounded) - _CENT / 2) * F.abs(divisor) > F.abs(dividend)
    correction = when(~needs_correction, 0).when(rounded > 0, _CENT).otherwise(-_CENT)
    return (rounded - correction).cast(result_type)


def percentage(part: Column, whole: Column, precision: int = 21) -> Column:
    """Return ``part`` as a percentage of ``whole`` (both integers), using ``rounded_ratio``."""
    return rounded_ratio(part.cast("decimal(24,0)") * 100, whole, precision)


def speed_per_hour(distance: Column, minutes: Column) -> Column:
    """Return distance per hour using ``rounded_ratio``, or null if ``minutes`` is 0."""
    return rounded_ratio(distance * 60, minutes, precision=18)


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows that match ``condition``, returning 0 if there are none."""
    return zeroifnull(F.sum(when(condition, col(column))))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``; null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def lookup_value(key: Column, mapping: Mapping, default: object) -> Column:
    """Look up ``key`` in a small mapping, returning ``default`` for null or unknown keys."""
    return coalesce(
        *(when(key == map_key, lit(value)) for map_key, value in mapping.items()),
        lit(default),
    )
