"""Co-partitions two tables into range fragments with shared bounds for partition-wise joins."""

from functools import partial

from pyspark.sql import DataFrame

from cineshard.errors import LayoutError
from cineshard.fragments.layout import DEFAULT_FRAGMENTS, FRAGMENT
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.schemes import RangeScheme, shared_bounds
from cineshard.functions.columns import named
from cineshard.operators.joins import join_with_suffix
from cineshard.operators.quantiles import select_finite_values
from cineshard.operators.sizing import fits_broadcast
from cineshard.operators.skew import KeyRowCounts, profile_key
from cineshard.session import run_concurrently
from cineshard.sources.literals import literal_frame
from cineshard.sources.tables import Table
from cineshard.sources.warehouse import Warehouse

LEFT_TABLE = "left_fragments"
RIGHT_TABLE = "right_fragments"


class _ProfiledLayout(RangeLayout):
    """A co-partitioned layout with its hot-key counts and both sides' data folders at build time."""

    def __init__(
        self, table: Table, key_rows: KeyRowCounts | None, built_folders: set[str]
    ):
        super().__init__(table)
        self.key_rows = key_rows
        self.built_folders = built_folders


def cofragment(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    output: Warehouse,
    num_fragments: int = DEFAULT_FRAGMENTS,
) -> list[RangeLayout]:
    """Partition both tables into equal-width ranges spanning their combined numeric join keys.

    Unless one side can be broadcast, the pass that computes the key range also detects hot keys,
    so ``join_fragments`` does not need to scan the fragments for them.
    """
    key_dfs, key_counts = [
        left.select(named(left_key)),
        right.select(named(right_key)),
    ], [None, None]
    if not (fits_broadcast(left) or fits_broadcast(right)):
        min_max_df, key_counts = _profile_keys(*key_dfs)
        key_dfs = [min_max_df]
    bounds = shared_bounds(num_fragments, *key_dfs)

    def build_layout(df: DataFrame, key: str, table_name: str) -> RangeLayout:
        return RangeLayout.build(df, output.table(table_name), RangeScheme(key, bounds))

    layouts = run_concurrently(
        output.spark,
        [
            lambda: build_layout(left, left_key, LEFT_TABLE),
            lambda: build_layout(right, right_key, RIGHT_TABLE),
        ],
    )
    built_folders = _data_folders(*layouts)
    return [
        _ProfiledLayout(layout.table, counts, built_folders)
        for layout, counts in zip(layouts, key_counts)
    ]


def join_fragments(
    left: RangeLayout,
    right: RangeLayout,
    fragments: range | None = None,
    suffix: str = "1",
) -> DataFrame:
    """Equi-join two layouts, returning ``fragment``, left columns and suffixed right columns.

    Equal keys have the same fragment number on both sides, so any of the ``fragments`` can be
    joined independently, reading only its files. The join is still distributed by key across all
    tasks, which keeps a skewed range from becoming a straggler task.
    """
    if left.scheme.bounds != right.scheme.bounds:
        raise LayoutError(
            f"{left.table.path} and {right.table.path} have different bounds"
        )
    right_df = right.read(fragments).drop(FRAGMENT)
    join_keys = left.scheme.column, right.scheme.column

    def get_cached_key_counts(layout: RangeLayout) -> KeyRowCounts | None:
        """Return the build-time counts if joining all fragments and neither layout has changed."""
        if fragments is not None or not isinstance(layout, _ProfiledLayout):
            return None
        return (
            layout.key_rows
            if layout.built_folders == _data_folders(left, right)
            else None
        )

    key_counts = get_cached_key_counts(left), get_cached_key_counts(right)
    return join_with_suffix(
        left.read(fragments), right_df, *join_keys, suffix, key_counts
    )


def _profile_keys(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, list[KeyRowCounts]]:
    """Return a DataFrame of both single-column inputs' finite min/max, and each one's hot keys."""
    spark = left.sparkSession
    key_type = left.union(right).dtypes[0][1]

    def profile(keys_df: DataFrame) -> tuple[list, KeyRowCounts]:
        finite_df = select_finite_values(keys_df, keys_df.columns[0])
        return profile_key(
            finite_df.withColumn("value", finite_df["value"].cast(key_type)), "value"
        )

    key_ranges, key_counts = zip(
        *run_concurrently(spark, [partial(profile, left), partial(profile, right)])
    )
    rows = [(bound,) for key_range in key_ranges for bound in key_range]
    return literal_frame(spark, rows, f"value {key_type}").coalesce(1), list(key_counts)


def _data_folders(*layouts: RangeLayout) -> set[str]:
    return {folder for layout in layouts for folder in layout.table.folders()}
