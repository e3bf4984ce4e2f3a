"""Partitioning schemes that define the bounds of range fragments."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from cineshard.fragments.layout import DEFAULT_FRAGMENTS, require_fragment_count
from cineshard.functions.columns import named
from cineshard.functions.intervals import (
    count_cuts_below,
    equal_width_bounds,
    equal_width_integer_bounds,
)
from cineshard.functions.numbers import within
from cineshard.model import MAX_RATING, MIN_RATING
from cineshard.operators.quantiles import compute_exact_quantiles, compute_key_bounds


@dataclass(frozen=True)
class RangeScheme:
    """Range partitioning where fragment ``i`` holds the values in ``(bounds[i], bounds[i + 1]]``.

    Fragment 0 also includes ``bounds[0]``. Null, NaN and out-of-bounds values have no fragment.
    """

    column: str
    bounds: tuple[float, ...]

    def __post_init__(self):
        intervals = list(zip(self.bounds, self.bounds[1:]))
        if not intervals or not all(lower <= upper for lower, upper in intervals):
            raise ValueError(
                f"bounds must be two or more ascending numbers, not {self.bounds}"
            )

    @property
    def fragments(self) -> int:
        return len(self.bounds) - 1

    def covers(self) -> Column:
        """Return whether the row belongs to a fragment; never null."""
        return within(named(self.column), self.bounds[0], self.bounds[-1])

    def route(self) -> Column:
        """Return the fragment index for a row that the scheme covers."""
        return count_cuts_below(named(self.column), self.bounds[1:-1])

    def require_interval(self, lower: float, upper: float) -> None:
        """Raise ``ValueError`` if the bounds are reversed or outside the domain."""
        if not self.bounds[0] <= lower <= upper <= self.bounds[-1]:
            domain = f"[{self.bounds[0]}, {self.bounds[-1]}]"
            raise ValueError(f"[{lower}, {upper}] is not an interval within {domain}")

    def fragments_between(self, lower: float, upper: float) -> range:
        """Return the fragments overlapping ``[lower, upper]``, which must be within the domain."""
        self.require_interval(lower, upper)
        cut_points = self.bounds[1:-1]
        return range(bisect_left(cut_points, lower), bisect_left(cut_points, upper) + 1)


def equal_width_scheme(
    num_fragments: int = DEFAULT_FRAGMENTS,
    column: str = "rating",
    lower: float = MIN_RATING,
    upper: float = MAX_RATING,
) -> RangeScheme:
    """Build an equal-width scheme over a fixed domain, by default the rating scale."""
    require_fragment_count(num_fragments)
    return RangeScheme(
        column, tuple(equal_width_bounds(float(lower), float(upper), num_fragments))
    )


def balanced_scheme(
    df: DataFrame, column: str, num_fragments: int = DEFAULT_FRAGMENTS
) -> RangeScheme:
    """Build a scheme with nearly equal row counts from exact quantiles of the finite values."""
    require_fragment_count(num_fragments)
    bounds = compute_exact_quantiles(df, column, num_fragments)
    return RangeScheme(column, tuple(bounds or [0] * (num_fragments + 1)))


def shared_bounds(num_fragments: int, *key_dfs: DataFrame) -> tuple[float, ...]:
    """Return equal-width bounds over the combined value range of single-column DataFrames."""
    require_fragment_count(num_fragments)
    lower, upper = compute_key_bounds(*key_dfs).first()
    if lower is None:
        return (0,) * (num_fragments + 1)
    if isinstance(lower, int):
        return tuple(equal_width_integer_bounds(lower, upper, num_fragments))
    return tuple(equal_width_bounds(float(lower), float(upper), num_fragments))
