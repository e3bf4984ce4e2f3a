"""Fragmentation jobs over the tables of a dataset. Each job returns the data it wrote.

Tables are written to ``output_dir``, or to scratch space if none is given. Each run rebuilds its
layouts, overwriting those of any previous run.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial, reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.fragments.cofragments import cofragment, join_fragments
from cineshard.fragments.compaction import (
    DEFAULT_FILE_ROWS,
    FILE_NUMBER,
    compact_layout,
    with_file_numbers,
)
from cineshard.fragments.layout import DEFAULT_FRAGMENTS, FRAGMENT, Layout
from cineshard.fragments.lookups import (
    BASE_TABLE,
    RANGE_TABLE,
    REFUSED_TABLE,
    ROUND_ROBIN_TABLE,
    BothLayouts,
)
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.fragments.schemes import balanced_scheme, equal_width_scheme
from cineshard.functions.places import encode_row_position
from cineshard.functions.times import split_by_utc_month
from cineshard.model import MAX_RATING, RATING_TYPE
from cineshard.session import run_concurrently
from cineshard.sources.arrivals import with_load_order
from cineshard.sources.datasets import Dataset, read_table
from cineshard.sources.exports import export_text, read_export
from cineshard.sources.literals import literal_frame
from cineshard.sources.rating_files import RATING_COLUMNS
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse

_FEED_COLUMNS = ("seq", *RATING_COLUMNS)
_FEED_BATCH = Batch("feed")


def range_partition(
    spark: SparkSession,
    data_dir: str,
    fragments: int = DEFAULT_FRAGMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Partition the feed into fragments over equal-width rating ranges."""
    return _build_feed_range_layout(spark, data_dir, fragments, output_dir).read()


def round_robin_partition(
    spark: SparkSession,
    data_dir: str,
    fragments: int = DEFAULT_FRAGMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Partition the feed round-robin, in arrival order, into evenly sized fragments."""
    return _build_feed_round_robin_layout(spark, data_dir, fragments, output_dir).read()


def range_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a range layout of the stored ratings, insert the feed and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    initial_df = _with_double_rating(dataset["ratings"])
    base = warehouse.table(BASE_TABLE)
    quarantine = warehouse.table(REFUSED_TABLE)
    build = partial(
        RangeLayout.build,
        initial_df,
        warehouse.table(RANGE_TABLE),
        equal_width_scheme(),
    )
    layout, *_ = run_concurrently(
        spark, [build, partial(base.replace, initial_df), quarantine.drop]
    )
    layout.insert(dataset["movierating"], _FEED_BATCH, base, quarantine)
    return layout.read()


def round_robin_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a round-robin layout of the stored ratings and insert the feed at the next position."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    initial_df = _with_double_rating(dataset["ratings"])
    base = warehouse.table(BASE_TABLE)
    table = warehouse.table(ROUND_ROBIN_TABLE)
    order = ["userid", "movieid"]
    build = partial(RoundRobinLayout.build, initial_df, table, order)
    position = encode_row_position(F.col("movieid"), block=F.col("userid"))
    ordered_df = with_load_order(initial_df.withColumn("place", position), "place")
    layout, _ = run_concurrently(spark, [build, partial(base.replace, ordered_df)])
    layout.insert(_read_feed(spark, data_dir), ["seq"], _FEED_BATCH, base)
    return layout.read()


def range_layout(
    spark: SparkSession, data_dir: str, counts: tuple[int, ...] = (5, 3)
) -> DataFrame:
    """Return the bounds and row counts of the feed's range fragments for each fragment count."""
    layouts = run_concurrently(
        spark, [partial(_build_feed_range_layout, spark, data_dir, n) for n in counts]
    )
    return reduce(
        DataFrame.union,
        (
            layout.describe().select(F.lit(layout.fragments).alias("fragments"), "*")
            for layout in layouts
        ),
    )


def round_robin_layout(
    spark: SparkSession, data_dir: str, counts: tuple[int, ...] = (5, 3)
) -> DataFrame:
    """Return the round-robin feed layout's row count and next fragment for each fragment count."""
    layouts = run_concurrently(
        spark,
        [partial(_build_feed_round_robin_layout, spark, data_dir, n) for n in counts],
    )
    return reduce(DataFrame.union, (layout.describe() for layout in layouts))


def range_query(
    spark: SparkSession,
    data_dir: str,
    lower: float = 1.5,
    upper: float = 3.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return feed ratings in ``[lower, upper]`` from each layout, with their fragment names."""
    equal_width_scheme().require_interval(lower, upper)
    return _build_feed_layouts(spark, data_dir, output_dir).between(lower, upper)


def point_query(
    spark: SparkSession,
    data_dir: str,
    value: float = 4.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return feed ratings equal to ``value`` from each layout, with their fragment names."""
    return range_query(spark, data_dir, value, value, output_dir)


def export_matches(
    spark: SparkSession,
    data_dir: str,
    lower: float = 1.0,
    upper: float = 4.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the results of a range query as comma-separated text and return its lines."""
    path = Warehouse.at(spark, output_dir).path("matches")
    export_text(range_query(spark, data_dir, lower, upper, output_dir), path)
    return read_export(spark, path)


def batch_range_query(
    spark: SparkSession, data_dir: str, lookups: str | None = None
) -> DataFrame:
    """Count matches per fragment for each ``(lo, hi)`` in the table at the path ``lookups``.

    Defaults to all ranges whose bounds are multiples of 0.5 on the rating scale.
    """
    lookups_df = (
        _half_step_ranges(spark) if lookups is None else read_table(spark, lookups)
    )
    return _build_feed_layouts(spark, data_dir).count_matches(lookups_df)


def reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the feed from each of its two layouts."""
    feed_df = Dataset(spark, data_dir)["movierating"]
    return _union_layouts(
        _build_both_layouts(feed_df, feed_df.columns), Layout.reconstruct
    )


def balanced_range_partition(
    spark: SparkSession,
    data_dir: str,
    fragments: int = DEFAULT_FRAGMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Partition the right-skewed box office revenue into range fragments of nearly equal size."""
    box_office_df = Dataset(spark, data_dir)["boxoffice"]
    scheme = balanced_scheme(box_office_df, "collection", fragments)
    table = Warehouse.at(spark, output_dir).table("takings_fragments")
    return RangeLayout.build(box_office_df, table, scheme).read()


def refragment_range(
    spark: SparkSession,
    data_dir: str,
    fragments: int = 12,
    output_dir: str | None = None,
) -> DataFrame:
    """Repartition the feed's five range fragments without reading the base table."""
    layout = _build_feed_range_layout(spark, data_dir, DEFAULT_FRAGMENTS, output_dir)
    layout.refragment(fragments)
    return layout.read()


def refragment_round_robin(
    spark: SparkSession,
    data_dir: str,
    fragments: int = 12,
    output_dir: str | None = None,
) -> DataFrame:
    """Repartition the feed's five round-robin fragments without reading the base table."""
    layout = _build_feed_round_robin_layout(
        spark, data_dir, DEFAULT_FRAGMENTS, output_dir
    )
    layout.refragment(fragments)
    return layout.read()


def upsert_range_fragments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the ratings' range layout; return rows with old and new fragments."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse.at(spark, output_dir).table(RANGE_TABLE)
    key_columns = ["userid", "movieid"]
    stored_df = _with_double_rating(dataset["ratings"])
    scheme = equal_width_scheme()
    layout = RangeLayout.build(stored_df, table, scheme)
    previous_df = stored_df.filter(scheme.covers()).select(
        *key_columns, scheme.route().alias("old_fragment")
    )
    layout.upsert(dataset["movierating"], key_columns, "seq")
    joined_df = layout.read().join(previous_df, key_columns, "left")
    return joined_df.select(*RATING_COLUMNS, FRAGMENT, "old_fragment")


def delete_from_fragments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply user and movie deletes to both feed layouts, rebalancing the round-robin one."""
    layouts = _build_both_layouts(
        _read_feed(spark, data_dir), _FEED_COLUMNS, output_dir
    )
    layouts.delete(Dataset(spark, data_dir)["delete_requests"])
    return _union_layouts(
        layouts, lambda layout: layout.read().select(FRAGMENT, *_FEED_COLUMNS)
    )


def compact_fragments(
    spark: SparkSession,
    data_dir: str,
    target_rows: int = DEFAULT_FILE_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert the feed into both layouts in monthly batches, then compact their small files."""
    feed_df = Dataset(spark, data_dir)["movierating"]
    warehouse = Warehouse.at(spark, output_dir)
    monthly_dfs = [
        df.select(*_FEED_COLUMNS) for df in split_by_utc_month(feed_df, "received_at")
    ]
    layouts = _build_both_layouts(
        _read_feed(spark, data_dir).limit(0), _FEED_COLUMNS, warehouse.folder
    )
    quarantine = warehouse.table(REFUSED_TABLE)
    quarantine.drop()

    def load_and_compact(layout: RangeLayout | RoundRobinLayout, **options) -> None:
        for batch_number, df in enumerate(monthly_dfs):
            layout.insert(df, batch=Batch(_FEED_BATCH.name, batch_number), **options)
        compact_layout(layout, target_rows)

    range_job = partial(load_and_compact, layouts.by_range, quarantine=quarantine)
    run_concurrently(
        spark,
        [range_job, partial(load_and_compact, layouts.round_robin, order=["seq"])],
    )
    columns = FRAGMENT, FILE_NUMBER, *_FEED_COLUMNS
    return _union_layouts(
        layouts, lambda layout: with_file_numbers(layout).select(*columns)
    )


def cofragmented_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Co-partition line items and orders by join key range, then join their fragments."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    items, orders = cofragment(
        dataset["lineitem"], dataset["orders"], "l_orderkey", "o_orderkey", warehouse
    )
    joined_table = warehouse.table("joined")
    joined_table.replace(join_fragments(items, orders), partition_by=FRAGMENT)
    item_columns = ["l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice"]
    order_columns = ["o_orderkey1", "o_custkey1", "o_orderstatus1", "o_totalprice1"]
    return joined_table.read().select(FRAGMENT, *item_columns, *order_columns)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["movierating"].select(*_FEED_COLUMNS)


def _half_step_ranges(spark: SparkSession) -> DataFrame:
    ratings = [Decimal(step) / 2 for step in range(2 * MAX_RATING + 1)]
    ranges = list(combinations_with_replacement(ratings, 2))
    return literal_frame(spark, ranges, f"lo {RATING_TYPE}, hi {RATING_TYPE}")


def _with_double_rating(ratings_df: DataFrame) -> DataFrame:
    return ratings_df.select("userid", "movieid", F.col("rating").cast("double"))


def _build_feed_range_layout(
    spark: SparkSession, data_dir: str, fragments: int, output_dir: str | None = None
) -> RangeLayout:
    table = Warehouse.at(spark, output_dir).table(RANGE_TABLE)
    return RangeLayout.build(
        _read_feed(spark, data_dir), table, equal_width_scheme(fragments)
    )


def _build_feed_round_robin_layout(
    spark: SparkSession, data_dir: str, fragments: int, output_dir: str | None = None
) -> RoundRobinLayout:
    table = Warehouse.at(spark, output_dir).table(ROUND_ROBIN_TABLE)
    return RoundRobinLayout.build(
        _read_feed(spark, data_dir), table, ["seq"], fragments
    )


def _build_feed_layouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> BothLayouts:
    return _build_both_layouts(_read_feed(spark, data_dir), RATING_COLUMNS, output_dir)


def _build_both_layouts(
    feed_df: DataFrame, columns: Sequence[str], output_dir: str | None = None
) -> BothLayouts:
    warehouse = Warehouse.at(feed_df.sparkSession, output_dir)
    scheme = equal_width_scheme()
    return BothLayouts.build(
        feed_df, warehouse, scheme, ["seq"], DEFAULT_FRAGMENTS, columns
    )


def _union_layouts(
    layouts: BothLayouts, read_layout: Callable[[Layout], DataFrame]
) -> DataFrame:
    labelled_dfs = (
        read_layout(layout).select(F.lit(layout.kind).alias("layout"), "*")
        for layout in layouts
    )
    return reduce(DataFrame.union, labelled_dfs)
