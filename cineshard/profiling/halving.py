"""Finds range bounds for a skewed column by bisecting intervals that contain too many rows."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cineshard.fragments.layout import DEFAULT_FRAGMENTS, require_fragment_count
from cineshard.functions.intervals import count_cuts_below, equal_width_bounds
from cineshard.operators.quantiles import compute_key_bounds, select_finite_values
from cineshard.sources.literals import literal_frame

_RESULT_SCHEMA = "fragment int, lower double, upper double, depth int, row_count bigint"
# Bisection levels covered by one scan, giving 256 histogram bins per pending interval.
_BISECTIONS_PER_SCAN = 8


class _Interval(NamedTuple):
    # Sort key: the initial interval's index, then 0 (lower half) or 1 (upper half) per bisection.
    path: tuple[int, ...]
    lower: float
    upper: float

    @property
    def depth(self) -> int:
        return len(self.path) - 1

    def halves(self) -> tuple["_Interval", "_Interval"]:
        midpoint = (self.lower + self.upper) / 2
        return (
            _Interval((*self.path, 0), self.lower, midpoint),
            _Interval((*self.path, 1), midpoint, self.upper),
        )

    def cell_bounds(self, levels: int) -> list[float]:
        """Return the upper bounds of the bins produced by bisecting ``levels`` deep."""
        if levels == 0:
            return [self.upper]
        return [
            bound for half in self.halves() for bound in half.cell_bounds(levels - 1)
        ]


def bisect_oversized_ranges(
    df: DataFrame,
    column: str,
    fragments: int = DEFAULT_FRAGMENTS,
    size_divisor: int = 20,
    max_depth: int = 40,
) -> DataFrame:
    """Recursively bisect equal-width intervals holding over ``1 / size_divisor`` of the values.

    An interval is not split further if all its values are equal or it has reached ``max_depth``.
    Returns every final interval in order, including empty ones, with its depth and row count.

    Fewer than ``size_divisor`` intervals can be oversized at once, so a scan collects at most a
    few thousand counts, and forty levels take five scans of the column.
    """
    require_fragment_count(fragments)
    values = select_finite_values(df, column).select(F.col("value").cast("double"))
    lower, upper = compute_key_bounds(values).first()
    bounds = [] if lower is None else equal_width_bounds(lower, upper, fragments)
    pending = [
        _Interval((i,), *endpoints)
        for i, endpoints in enumerate(zip(bounds, bounds[1:]))
    ]
    final_intervals, total_rows = [], None

    def bisect_interval(
        interval: _Interval, bins: Sequence[Row | None]
    ) -> Iterator[_Interval]:
        """Bisect down to single bins, record final intervals, and yield those needing a rescan."""
        non_empty_bins = [row for row in bins if row is not None]
        row_count = sum(row.size for row in non_empty_bins)
        within_limit = row_count * size_divisor <= total_rows
        if (
            within_limit
            or non_empty_bins[0].least == non_empty_bins[-1].greatest
            or interval.depth >= max_depth
        ):
            final_intervals.append((interval, row_count))
        elif len(bins) == 1:
            yield interval
        else:
            lower_half, upper_half = interval.halves()
            yield from bisect_interval(lower_half, bins[: len(bins) // 2])
            yield from bisect_interval(upper_half, bins[len(bins) // 2 :])

    while pending:
        histograms = _compute_interval_histograms(values, pending)
        total_rows = total_rows or sum(
            row.size for bins in histograms for row in bins if row is not None
        )
        pending = [
            subinterval
            for pair in zip(pending, histograms)
            for subinterval in bisect_interval(*pair)
        ]

    result = [
        (fragment, interval.lower, interval.upper, interval.depth, row_count)
        for fragment, (interval, row_count) in enumerate(sorted(final_intervals))
    ]
    return literal_frame(df.sparkSession, result, _RESULT_SCHEMA)


def _compute_interval_histograms(
    values: DataFrame, intervals: Sequence[_Interval]
) -> list[list[Row | None]]:
    """Return per-bin count, min and max for each of the ascending intervals; None for empty bins."""
    bin_edges, bin_ranges = [], []
    for interval in intervals:
        # Only the very first interval includes its lower bound.
        bin_edges.append(interval.lower if any(interval.path) else float("-inf"))
        upper_bounds = interval.cell_bounds(_BISECTIONS_PER_SCAN)
        bin_ranges.append(range(len(bin_edges), len(bin_edges) + len(upper_bounds)))
        bin_edges += upper_bounds
    bin_stats = (
        values.filter(F.col("value").between(intervals[0].lower, intervals[-1].upper))
        .groupBy(count_cuts_below(F.col("value"), bin_edges).alias("cell"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    stats_by_bin = {row.cell: row for row in bin_stats.collect()}
    return [
        [stats_by_bin.get(index) for index in bin_range] for bin_range in bin_ranges
    ]
