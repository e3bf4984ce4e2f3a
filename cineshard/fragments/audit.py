"""Validates a stored layout against its base table.

``verify_layout`` is cheap enough to run after every build: it compares counts and checksums and
shuffles only aggregates. ``audit`` compares the rows themselves and reports which fragments
differ. ``repair`` then rewrites only those fragments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.errors import LayoutError
from cineshard.fragments.layout import FRAGMENT, Layout
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.round_robin import RoundRobinLayout, round_robin_fragment
from cineshard.functions.columns import named
from cineshard.operators.ordering import POSITION, add_row_numbers
from cineshard.sources.scratch import scratch_scope

# Sentinel fragment number for base rows that fall outside every range fragment.
NO_FRAGMENT = -1


def audit(
    base_df: DataFrame, layout: Layout, num_fragments: int, order: Sequence[str] = ()
) -> DataFrame:
    """Compare each fragment with the base rows that belong in it, as multisets.

    Returns ``expected_rows``, ``actual_rows``, ``missing_rows``, ``surplus_rows`` and ``sound`` per
    fragment. A range layout gets an extra row, fragment -1, for the base rows outside its
    bounds. A round-robin layout requires the ``order`` used to partition the base table. Raises
    ``LayoutError`` if the layout's fragment count differs from ``num_fragments``.

    Both sides share one aggregation, which combines identical rows before the shuffle.
    """
    _require_expected_fragments(layout, num_fragments)
    return _compare_fragments(_placed(base_df, layout, order), layout)


def repair(base_df: DataFrame, layout: Layout, order: Sequence[str] = ()) -> list[int]:
    """Rebuild the fragments that fail ``audit`` from ``base_df``, and return their numbers.

    Files in valid fragments are left untouched, and the repair is atomic for readers.
    For round-robin layouts, rows that tie in ``order`` must be exact duplicates.
    """
    table = layout.table
    with scratch_scope(table.spark):
        assigned_df = _placed(base_df, layout, order)
        audit_rows = (
            _compare_fragments(assigned_df, layout)
            .filter(F.col(FRAGMENT) != NO_FRAGMENT)
            .collect()
        )
        invalid_fragments = sorted(row[FRAGMENT] for row in audit_rows if not row.sound)
        if invalid_fragments:
            total_rows = sum(row.expected_rows for row in audit_rows)
            properties = (
                {"next_position": total_rows}
                if isinstance(layout, RoundRobinLayout)
                else None
            )
            replacement_df = assigned_df.filter(F.col(FRAGMENT).isin(invalid_fragments))
            table.rewrite(
                replacement_df,
                table.partition_folders(invalid_fragments),
                properties=properties,
            )
    return invalid_fragments


def verify_layout(base_df: DataFrame, layout: Layout, num_fragments: int) -> None:
    """Raise ``LayoutError`` unless the layout is a valid partitioning of ``base_df``.

    Checks the fragment count, the row count of each fragment, that every row is stored only in its
    assigned fragment, and that the fragments' combined checksum matches the base table's.
    """
    _require_expected_fragments(layout, num_fragments)
    checksum = _row_checksum(layout.columns).alias("digest")
    if isinstance(layout, RangeLayout):
        scheme = layout.scheme
        base_df = base_df.filter(scheme.covers())
        expected_fragment = scheme.route()
        base_fragment = scheme.route()
    else:
        expected_fragment = round_robin_fragment(F.col(POSITION), num_fragments)
        base_fragment = F.lit(0)

    stored_df = layout.read().select(
        F.lit(True).alias("stored"), FRAGMENT, expected_fragment.alias("home"), checksum
    )
    fragment_stats = (
        stored_df.union(
            base_df.select(F.lit(False), base_fragment, base_fragment, checksum)
        )
        .groupBy("stored", FRAGMENT)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("home") != F.col(FRAGMENT)).alias("misplaced"),
            F.sum("digest").alias("digest"),
        )
        .collect()
    )
    actual_counts = {row[FRAGMENT]: row.rows for row in fragment_stats if row.stored}
    expected_counts = {
        row[FRAGMENT]: row.rows for row in fragment_stats if not row.stored
    }
    if isinstance(layout, RoundRobinLayout):
        total_rows = sum(expected_counts.values())
        expected_counts = {
            i: len(range(i, total_rows, num_fragments))
            for i in range(min(num_fragments, total_rows))
        }

    if any(row.misplaced for row in fragment_stats):
        raise LayoutError(f"{layout.table.path} has rows outside their own fragment")
    if actual_counts != expected_counts:
        raise LayoutError(
            f"{layout.table.path} has the fragment sizes {actual_counts}, not {expected_counts}"
        )
    if sum(int(row.digest) * (1 if row.stored else -1) for row in fragment_stats):
        raise LayoutError(
            f"{layout.table.path} does not hold the rows of its base table"
        )


def _placed(base_df: DataFrame, layout: Layout, order: Sequence[str]) -> DataFrame:
    """Assign each base row to its expected fragment, or to ``NO_FRAGMENT`` if out of bounds."""
    if isinstance(layout, RangeLayout):
        scheme = layout.scheme
        expected_fragment = F.when(scheme.covers(), scheme.route()).otherwise(
            NO_FRAGMENT
        )
    elif order:
        base_df = add_row_numbers(base_df, order).rows
        expected_fragment = round_robin_fragment(F.col(POSITION), layout.fragments)
    else:
        raise ValueError(
            "auditing a round-robin layout needs the order of its base table"
        )
    return base_df.withColumn(FRAGMENT, expected_fragment).select(
        *layout.own_columns, *map(named, layout.columns)
    )


def _compare_fragments(assigned_df: DataFrame, layout: Layout) -> DataFrame:
    value_columns = [
        named(name).alias(f"value_{i}") for i, name in enumerate(layout.columns)
    ]
    expected_df = assigned_df.select(FRAGMENT, *value_columns)
    actual_df = layout.read().select(FRAGMENT, *value_columns)
    counts_df = (
        expected_df.withColumn("stored", F.lit(False))
        .union(actual_df.withColumn("stored", F.lit(True)))
        .groupBy(*expected_df.columns)
        .agg(
            F.count_if(~F.col("stored")).alias("expected"),
            F.count_if("stored").alias("actual"),
        )
        .select(FRAGMENT, "expected", "actual")
    )
    first_fragment = NO_FRAGMENT if isinstance(layout, RangeLayout) else 0
    all_fragments_df = assigned_df.sparkSession.range(
        first_fragment, layout.fragments, numPartitions=1
    )
    count_diff = F.col("expected") - F.col("actual")
    return (
        counts_df.union(
            all_fragments_df.select(F.col("id").cast("int"), F.lit(0), F.lit(0))
        )
        .groupBy(FRAGMENT)
        .agg(
            F.sum("expected").alias("expected_rows"),
            F.sum("actual").alias("actual_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
            F.bool_and(count_diff == 0).alias("sound"),
        )
    )


def _require_expected_fragments(layout: Layout, num_fragments: int) -> None:
    if layout.fragments != num_fragments:
        raise LayoutError(
            f"{layout.table.path} has {layout.fragments} fragments, not {num_fragments}"
        )


def _row_checksum(columns: Sequence[str]) -> Column:
    """Return a summable row hash. ``xxhash64`` skips nulls, so null flags are hashed as well."""
    values = [named(name) for name in columns]
    return F.xxhash64(*values, *(value.isNull() for value in values)).cast(
        "decimal(28,0)"
    )
