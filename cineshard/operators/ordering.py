"""Global sorting and consecutive row numbering without an unpartitioned window.

Rows are range-partitioned into sorted *runs* and written once. A row's position is its rank within
its run plus the sizes of all earlier runs, so only one count per run is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.functions.columns import (
    named,
    require_unused_names,
    stable_row_hash,
    unused_name,
)
from cineshard.functions.numbers import number_array
from cineshard.operators.sizing import estimate_partitions
from cineshard.sources.scratch import saved
from cineshard.sources.tables import Table

POSITION = "position"
RUN = "sort_run"
RANK = "sort_rank"

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
# Tied rows within one input partition can be split across this many hash buckets.
_TIE_BREAK_BUCKETS = 64


class NumberedRows(NamedTuple):
    """A DataFrame with a consecutive ``position`` column, and its row count."""

    rows: DataFrame
    size: int


def sort_into_runs(
    df: DataFrame,
    order: Sequence[str],
    run_col: str = RUN,
    rank_col: str = RANK,
    num_partitions: int | None = None,
) -> DataFrame:
    """Sort ascending (NaN after all numbers, nulls last) and add run and rank columns.

    Ties are split by input partition and then by row hash, so even a value that makes up a third of
    the table is spread over many runs. Run boundaries are sampled, so materialize the result
    before reusing it.
    """
    require_unused_names(df.columns, [run_col, rank_col])
    sort_keys = ascending(order)
    bucket_offset = F.spark_partition_id().cast("bigint") * _TIE_BREAK_BUCKETS
    return (
        df.withColumn(
            run_col, bucket_offset + F.pmod(stable_row_hash(df), _TIE_BREAK_BUCKETS)
        )
        .repartitionByRange(
            num_partitions or estimate_partitions(df), *sort_keys, run_col
        )
        .sortWithinPartitions(*sort_keys)
        .withColumn(run_col, F.spark_partition_id())
        .withColumn(
            rank_col, F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )


def ascending(order: Sequence[str]) -> list[Column]:
    return [named(name).asc_nulls_last() for name in order]


def add_row_numbers(
    df: DataFrame, order: Sequence[str], start: int = 0
) -> NumberedRows:
    """Number the rows from ``start`` in the given order. The order of ties is unspecified."""
    require_unused_names(df.columns, [POSITION])
    return _assign_positions(saved(sort_into_runs(df, order)), start)


def sort_table(
    df: DataFrame, column: str, output: Table, num_partitions: int | None = None
) -> DataFrame:
    """Overwrite ``output`` with ``df`` sorted by ``column`` and return it with row positions.

    This takes one shuffle and one write. The table keeps every column and adds ``sort_run`` and
    ``sort_rank`` so readers can recover the order. If either name or ``position`` collides with an
    existing column, underscores are added and the resulting name is recorded in the table properties.
    """
    run_col, rank_col, position_col = (
        unused_name(df.columns, name) for name in (RUN, RANK, POSITION)
    )
    properties = {
        "sorted_by": column,
        "order_columns": [run_col, rank_col, position_col],
    }
    output.replace(
        sort_into_runs(df, [column], run_col, rank_col, num_partitions),
        properties=properties,
    )
    return read_sorted(output)


def read_sorted(table: Table) -> DataFrame:
    """Read a table written by ``sort_table``, with the zero-based position as the first column."""
    return _assign_positions(
        table.read(), 0, *table.properties().get("order_columns", ())
    ).rows


def _assign_positions(
    runs: DataFrame,
    start: int,
    run_col: str = RUN,
    rank_col: str = RANK,
    position_col: str = POSITION,
) -> NumberedRows:
    run_sizes = dict(runs.groupBy(run_col).count().collect())
    ordered_sizes = (
        run_sizes.get(run_id, 0) for run_id in range(max(run_sizes, default=0))
    )
    run_offsets = number_array(list(accumulate(ordered_sizes, initial=start)))
    row_position = F.get(run_offsets, F.col(run_col)) + F.col(rank_col)
    return NumberedRows(
        runs.select(row_position.alias(position_col), "*").drop(run_col, rank_col),
        sum(run_sizes.values()),
    )
