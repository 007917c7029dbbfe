"""Numeric helpers that preserve nulls, tolerate floating-point error and do not raise in ANSI mode."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums and means vary with summation order, so values within this tolerance are treated as equal.
RELATIVE_TOLERANCE = 1e-9


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if an input is null or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if an input is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def tolerance_lower_bound(value: Column) -> Column:
    """Return the smallest number within the relative tolerance of ``value``."""
    return value * (1.0 - RELATIVE_TOLERANCE * F.signum(value))


def just_above(value: Column) -> Column:
    """Return the largest number within the relative tolerance of ``value``."""
    return value * (1.0 + RELATIVE_TOLERANCE * F.signum(value))


def distinct_ascending(numbers: Column) -> Column:
    """Deduplicate an ascending array, dropping elements within the relative tolerance of their predecessor."""
    return F.filter(
        numbers,
        lambda number, i: (i == 0) | (number > just_above(F.get(numbers, i - 1))),
    )


def to_exact_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products of counts neither overflow nor lose precision."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def sql_double(number: float) -> str:
    """Format ``number`` as a SQL double literal that round-trips exactly."""
    number = float(number)
    return f"{number!r}D" if math.isfinite(number) else f"double('{number}')"


def double_array(numbers: Iterable[float]) -> Column:
    """A constant ``array<double>``, built in one call however long it is."""
    return F.expr(
        f"cast(array({', '.join(map(sql_double, numbers))}) as array<double>)"
    )


def interpolate(value: Column, xs: Sequence[float], ys: Sequence[float]) -> Column:
    """Linearly interpolate ``value`` between the knots ``(xs[i], ys[i])``, clamping outside their range.

    ``xs`` must be strictly increasing. The segment is found by binary search, so cost is logarithmic in the knot count.
    """
    if len(xs) == 1:
        return F.when(value.isNotNull(), float(ys[0]))
    knot_x = double_array(xs)
    knot_y = double_array(ys)
    strides = F.array(
        *[F.lit(1 << power) for power in reversed(range(len(xs).bit_length()))]
    )

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(value >= F.get(knot_x, index + stride), index + stride).otherwise(
            index
        )

    def interpolate_segment(index: Column) -> Column:
        x0, x1, y0, y1 = (
            F.get(knots, index + offset)
            for knots in (knot_x, knot_y)
            for offset in (0, 1)
        )
        in_segment = (value > x0) & x1.isNotNull()
        return F.when(in_segment, y0 + (y1 - y0) * ((value - x0) / (x1 - x0))).when(
            value.isNotNull(), y0
        )

    return F.aggregate(strides, F.lit(0), advance_index, interpolate_segment)
