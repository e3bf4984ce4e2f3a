"""Running totals within groups, where a single group may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cineshard.operators.ordering import RANK, RUN, ascending, sort_into_runs
from cineshard.operators.skew import HotKeys
from cineshard.sources.scratch import saved


def with_running_totals(
    df: DataFrame,
    group_by: str | HotKeys,
    order: Sequence[str],
    sum_cols: Sequence[str],
    lag_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lagged values within each group, in the given order.

    For each column in ``sum_cols``, ``<name>_before`` is its sum over the preceding rows (0 for
    the first) and ``<name>_total`` its sum over the whole group. For each column in ``lag_cols``,
    ``<name>_previous`` is its value in the preceding row (null for the first).

    ``group_by`` identifies a non-null column. With ``HotKeys``, only hot groups are split across
    tasks and the rest use a regular window. With a column name, all groups are split.
    """
    if isinstance(group_by, str):
        return _running_totals_across_runs(df, [group_by], order, sum_cols, lag_cols)
    keys = list(group_by.columns)
    if not group_by:
        return _running_totals_single_window(df, keys, order, sum_cols, lag_cols)
    non_hot_df = _running_totals_single_window(
        df.filter(~group_by.is_hot()), keys, order, sum_cols, lag_cols
    )
    return non_hot_df.unionByName(
        _running_totals_across_runs(
            df.filter(group_by.is_hot()), keys, order, sum_cols, lag_cols
        )
    )


def _running_totals_single_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sum_cols: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*ascending(order))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {f"{name}_before": _sum_preceding(name, window) for name in sum_cols}
        | {f"{name}_total": F.sum(name).over(full_window) for name in sum_cols}
        | {f"{name}_previous": F.lag(name).over(window) for name in lag_cols}
    )


def _running_totals_across_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sum_cols: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Split groups into sorted runs and seed each run with aggregates of the preceding runs."""
    runs = saved(sort_into_runs(df, [*keys, *order]))
    run_summaries = runs.groupBy(*keys, RUN).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max_by(name, RANK).alias(f"{name}_last") for name in lag_cols),
    )
    last_cols = [f"{name}_last" for name in lag_cols]
    carryover = _running_totals_single_window(
        run_summaries, keys, [RUN], sum_cols, last_cols
    ).drop(*sum_cols, *last_cols)
    carryover = carryover.withColumnsRenamed(
        {f"{c}_last_previous": f"{c}_previous" for c in lag_cols}
    )

    window = Window.partitionBy(*keys, RUN).orderBy(RANK)
    is_run_start = F.row_number().over(window) == 1
    sum_exprs = {
        f"{c}_before": F.col(f"{c}_before") + _sum_preceding(c, window)
        for c in sum_cols
    }
    lag_exprs = {
        f"{c}_previous": F.when(is_run_start, F.col(f"{c}_previous")).otherwise(
            F.lag(c).over(window)
        )
        for c in lag_cols
    }
    return (
        runs.join(carryover, [*keys, RUN])
        .withColumns(sum_exprs | lag_exprs)
        .drop(RUN, RANK)
    )


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))
