"""Right-closed intervals: a boundary value belongs to the lower interval."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cineshard.functions.numbers import number_array

# Maximum number of cut points to inline as nested comparisons; above this, search an array.
_MAX_INLINE_CUTS = 32


def equal_width_bounds(lower: float, upper: float, num_intervals: int) -> list[float]:
    """Return ``num_intervals + 1`` equal-width bounds. Endpoints are exact, so no value is lost."""
    return [
        lower + (upper - lower) * i / num_intervals for i in range(num_intervals)
    ] + [float(upper)]


def equal_width_integer_bounds(lower: int, upper: int, num_intervals: int) -> list[int]:
    """Return equal-width bounds for integers, splitting them exactly even beyond 2^53."""
    return [
        lower + (upper - lower) * i // num_intervals for i in range(num_intervals + 1)
    ]


def count_cuts_below(value: Column, cut_points: Sequence[float]) -> Column:
    """Count the ascending ``cut_points`` strictly below ``value`` using binary search."""
    if len(cut_points) <= _MAX_INLINE_CUTS:
        return _comparison_tree(value, cut_points, 0, len(cut_points))
    cut_array = number_array(cut_points)
    strides = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(cut_points).bit_length())))
    )

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(cut_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)


def _comparison_tree(
    value: Column, cut_points: Sequence[float], low: int, high: int
) -> Column:
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    return F.when(
        value <= cut_points[mid], _comparison_tree(value, cut_points, low, mid)
    ).otherwise(_comparison_tree(value, cut_points, mid + 1, high))
