from collections import Counter
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import functions as F

from cineshard.commands import repair_layout
from cineshard.errors import LayoutError, RejectedInputError
from cineshard.fragments.audit import audit, repair, verify_layout
from cineshard.fragments.cofragments import cofragment, join_fragments
from cineshard.fragments.lookups import (
    BASE_TABLE,
    RANGE_TABLE,
    ROUND_ROBIN_TABLE,
    BothLayouts,
)
from cineshard.fragments.queries import round_robin_insert
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.fragments.schemes import (
    balanced_scheme,
    equal_width_scheme,
    shared_bounds,
)
from cineshard.sources.literals import literal_frame
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse
from tests.helpers import to_multiset, column, get_physical_plan, stopped_before

# Twenty ratings covering the scale in steps of 0.5. Entry k is user 1's rating of movie k.
SAMPLE_RATINGS = [
    5,
    4.5,
    4,
    3.5,
    3,
    2.5,
    2,
    1.5,
    1,
    0.5,
    0,
    3.5,
    5,
    4,
    5,
    2.5,
    5,
    3.5,
    5,
    1.5,
]
ORDER = ["movieid"]


def ratings(spark, rows):
    return literal_frame(spark, rows, "userid bigint, movieid bigint, rating double")


def sizes(layout):
    counts = Counter(column(layout.read(), "fragment"))
    return [counts[fragment] for fragment in range(layout.fragments)]


@pytest.fixture(scope="module")
def twenty(spark):
    return ratings(
        spark, [(1, movie, rating) for movie, rating in enumerate(SAMPLE_RATINGS)]
    )


@pytest.fixture(scope="module")
def shared(spark, twenty):
    """Build range and round-robin layouts of the sample ratings for read-only tests."""
    return BothLayouts.build(
        twenty, Warehouse.temporary(spark), equal_width_scheme(), ORDER, 5
    )


@pytest.fixture
def layouts(twenty, warehouse):
    return BothLayouts.build(twenty, warehouse, equal_width_scheme(), ORDER, 5)


def test_range_fragment_sizes_and_reconstruction(twenty, warehouse):
    for expected in ([3, 3, 3, 5, 6], [20], [8, 12], [5, 4, 11], [2, 1, 3, 2, 4, 2, 6]):
        layout = RangeLayout.build(
            twenty, warehouse.table("t"), equal_width_scheme(len(expected))
        )
        assert sizes(layout) == expected
        assert to_multiset(layout.reconstruct()) == to_multiset(twenty)


@pytest.mark.parametrize("count", [1, 3, 5, 20, 23])
def test_round_robin_ignores_physical_row_order(twenty, warehouse, count):
    layout = RoundRobinLayout.build(
        twenty.repartition(7), warehouse.table("t"), ORDER, count
    )
    assignments = to_multiset(layout.read().select("movieid", "fragment"))
    assert assignments == {(k, k % count): 1 for k in range(20)}
    assert tuple(layout.describe().first()) == (count, 20, 20 % count)
    verify_layout(twenty, layout, count)


@pytest.mark.parametrize("count", [0, -1, 2.5, "5", True, None])
def test_fragment_count_must_be_a_positive_integer(twenty, warehouse, count):
    with pytest.raises(ValueError, match="positive integer"):
        equal_width_scheme(count)
    with pytest.raises(ValueError, match="positive integer"):
        BothLayouts.build(twenty, warehouse, equal_width_scheme(), ORDER, count)
    assert warehouse.names() == []


def test_empty_layouts_keep_bounds_and_schema(twenty, warehouse):
    BothLayouts.build(twenty.limit(0), warehouse, equal_width_scheme(2), ORDER, 3)
    by_range, round_robin = BothLayouts.open(warehouse)
    assert set(to_multiset(by_range.describe())) == {(0, 0.0, 2.5, 0), (1, 2.5, 5.0, 0)}
    assert tuple(round_robin.describe().first()) == (3, 0, 0)
    assert (
        by_range.reconstruct().dtypes
        == round_robin.reconstruct().dtypes
        == twenty.dtypes
    )
    with pytest.raises(LayoutError):
        RangeLayout(warehouse.table(ROUND_ROBIN_TABLE))


def test_range_layout_supports_arbitrary_column_and_domain(spark, warehouse):
    df = spark.range(-12, 13).select(F.col("id").cast("decimal(5,2)").alias("a.b"))
    layout = RangeLayout.build(
        df, warehouse.table("t"), equal_width_scheme(2, "a.b", -10, 10)
    )
    assert sizes(layout) == [11, 10]
    assert (
        sizes(RangeLayout.build(df, layout.table, balanced_scheme(df, "a.b")))
        == [5] * 5
    )


def test_range_insert_routes_by_stored_bounds(spark, twenty, warehouse):
    layout = RangeLayout.build(twenty, warehouse.table("t"), equal_width_scheme())
    files_before = set(layout.read().inputFiles())
    RangeLayout(warehouse.table("t")).insert(
        ratings(spark, [(100, 2, 3.0), (100, 2, 0.0)])
    )
    assert set(to_multiset(layout.read().filter("userid = 100"))) == {
        (2, 100, 2, 3.0),
        (0, 100, 2, 0.0),
    }
    assert files_before < set(layout.read().inputFiles())


@pytest.mark.parametrize("rating", [5.1, -0.1, None, float("nan")])
def test_strict_insert_rejects_the_whole_batch(spark, shared, warehouse, rating):
    batch_df = ratings(spark, [(2, 1, 3.0), (2, 2, rating)])
    with pytest.raises(RejectedInputError):
        shared.by_range.insert(batch_df, base=warehouse.table("base"))
    assert shared.by_range.read().count() == 20 and warehouse.names() == []


def test_interrupted_range_insert_applies_exactly_once_on_retry(
    spark, twenty, layouts, warehouse
):
    warehouse.store("base", twenty)
    batch_df = ratings(spark, [(2, 1, 3.0), (2, 2, 9.0)])
    insert_args = (
        batch_df,
        Batch("march"),
        warehouse.table("base"),
        warehouse.table("refused"),
    )
    with stopped_before(RANGE_TABLE, version=2):
        layouts.by_range.insert(*insert_args)
    layouts.by_range.insert(*insert_args)
    assert (warehouse["base"].count(), warehouse["refused"].count()) == (21, 1)
    assert to_multiset(layouts.by_range.reconstruct()) == to_multiset(warehouse["base"])


def test_round_robin_inserts_resume_at_next_fragment(spark, twenty, layouts, warehouse):
    warehouse.store("base", twenty)
    batch_df = ratings(spark, [(100, 1, 3.0)])
    base_table = warehouse.table("base")
    with stopped_before("base", version=2):
        layouts.round_robin.insert(batch_df, ORDER, Batch("feed", 0), base_table)
    for batch_id in range(3):
        layouts.round_robin.insert(batch_df, ORDER, Batch("feed", batch_id), base_table)
    inserted_df = (
        layouts.round_robin.read().filter("userid = 100").select("position", "fragment")
    )
    assert to_multiset(inserted_df) == {(20, 0): 1, (21, 1): 1, (22, 2): 1}
    verify_layout(base_table.read(), layouts.round_robin, 5)


@pytest.mark.parametrize(
    ("lower", "upper", "matches", "fragments"),
    [
        (1.5, 3.5, 18, "123"),
        (1, 4, 24, "0123"),
        (2.2, 2.8, 4, "2"),
        (0, 0, 2, "0"),
        (3, 3, 2, "2"),
    ],
)
def test_lookups_prune_partitions_and_push_down_filters(
    shared, lower, upper, matches, fragments
):
    df = shared.between(lower, upper)
    assert df.count() == matches
    scanned = {
        file.split("fragment=")[1][0] for file in df.inputFiles() if RANGE_TABLE in file
    }
    assert scanned == set(fragments)
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual" in get_physical_plan(
        df
    )


def test_point_lookup_returns_fragment_names(shared):
    names = {"RangeRatingsPart4", "RoundRobinRatingsPart1"}
    assert set(to_multiset(shared.equal_to(4.5))) == {
        (name, 1, 1, 4.5) for name in names
    }
    renamed = BothLayouts(
        RangeLayout(shared.by_range.table, "part_"), shared.round_robin
    )
    assert column(renamed.equal_to(2), "fragment_name") == [
        "RoundRobinRatingsPart1",
        "part_1",
    ]


@pytest.mark.parametrize("bounds", [(3, 2), (-0.1, 2), (2, 5.1), (float("nan"), 1)])
def test_lookups_reject_invalid_bounds(shared, bounds):
    with pytest.raises(ValueError, match="not an interval"):
        shared.between(*bounds)


def test_batch_lookup_counts_match_individual_lookups(spark, shared):
    valid_ranges = [(0.0, 5.0), (2.2, 2.8), (3.5, 3.5), (3.6, 3.7)]
    all_ranges = [
        *valid_ranges,
        valid_ranges[0],
        (4.0, 1.0),
        (None, 2.0),
        (1.0, float("nan")),
    ]
    expected = {
        (*bounds, *row): 1
        for bounds in valid_ranges
        for row in shared.between(*bounds).groupBy("fragment_name").count().collect()
    }
    lookups_df = literal_frame(spark, all_ranges, "lo double, hi double")
    assert to_multiset(shared.count_matches(lookups_df)) == expected


def test_fractional_lookup_bounds_on_integer_column(spark, warehouse):
    scheme = equal_width_scheme(1, "id", 0, 9)
    both = BothLayouts.build(spark.range(9), warehouse, scheme, ["id"], 1)
    counts_df = both.count_matches(
        literal_frame(spark, [(1.5, 3.5)], "lo double, hi double")
    )
    assert column(counts_df, "match_count") == [2, 2]


def test_refragment_recovers_from_interruption_and_removes_stale_folders(
    twenty, layouts
):
    layout = layouts.by_range
    with stopped_before(RANGE_TABLE, version=2):
        layout.refragment(3)
    assert sizes(layout) == [3, 3, 3, 5, 6]
    layout.refragment(3)
    assert sizes(layout) == [5, 4, 11] and layout.table.unused_folders() == []
    verify_layout(twenty, layout, 3)


def test_refragment_preserves_round_robin_order(twenty, layouts):
    layouts.round_robin.refragment(3)
    assert (
        sizes(layouts.round_robin) == [7, 7, 6]
        and layouts.round_robin.next_fragment == 2
    )
    verify_layout(twenty, layouts.round_robin, 3)


def test_upsert_moves_rows_and_rewrites_only_affected_folders(spark, layouts):
    layout = layouts.by_range
    unaffected_files = set(layout.read([1, 2, 3]).inputFiles())
    rows = [
        (1, 1, 0, 2.0),
        (2, 1, 0, 0.5),
        (3, 1, 0, 9.0),
        (4, 2, 0, 1.0),
        (5, None, 0, 1.0),
    ]
    changes_df = literal_frame(
        spark, rows, "seq int, userid bigint, movieid bigint, rating double"
    )
    with stopped_before(RANGE_TABLE, version=2):
        layout.upsert(changes_df, ["userid", "movieid"], "seq")
    for _ in range(2):
        layout.upsert(changes_df, ["userid", "movieid"], "seq")
        assert to_multiset(layout.read().filter("movieid = 0")) == {
            (0, 1, 0, 0.5): 1,
            (0, 2, 0, 1.0): 1,
        }
        assert sizes(layout) == [5, 3, 3, 5, 5]
    assert set(layout.read([1, 2, 3]).inputFiles()) == unaffected_files


def test_delete_rebalances_round_robin_fragments(spark, twenty, layouts):
    requests_df = literal_frame(
        spark, [(0,), (5,), (5,), (10,), (None,)], "movieid bigint"
    )
    with stopped_before(ROUND_ROBIN_TABLE, version=2):
        layouts.delete(requests_df)
    layouts.delete(requests_df)
    for layout in layouts:
        verify_layout(twenty.filter("movieid NOT IN (0, 5, 10)"), layout, 5)
        assert layout.table.unused_folders() == []
    layouts.round_robin.insert(ratings(spark, [(100, 1, 3.0)]), ORDER)
    assert column(layouts.round_robin.read().filter("userid = 100"), "fragment") == [2]


@pytest.mark.parametrize(
    ("damage", "message", "missing", "surplus"),
    [
        (lambda df: df.filter("movieid != 4"), "sizes", 1, 0),
        (lambda df: df.union(df.filter("movieid = 4")), "sizes", 0, 1),
        (lambda df: df.replace(4, 99, "movieid"), "rows of its base", 1, 1),
        (
            lambda df: df.withColumn(
                "fragment", F.expr("if(movieid = 4, 0, fragment)")
            ),
            "outside their own",
            1,
            1,
        ),
    ],
    ids=["lost", "doubled", "altered", "moved"],
)
def test_verify_and_audit_detect_corruption(
    twenty, layouts, damage, message, missing, surplus
):
    for layout in layouts:
        layout.table.rewrite(damage(layout.read()), layout.table.folders())
        with pytest.raises(LayoutError, match=message):
            verify_layout(twenty, layout, 5)
        findings_df = audit(twenty, layout, 5, ORDER).filter("NOT sound")
        totals_df = findings_df.agg(F.sum("missing_rows"), F.sum("surplus_rows"))
        assert totals_df.first() == (missing, surplus)


def test_audit_checks_the_fragment_count(twenty, shared):
    with pytest.raises(LayoutError, match="5 fragments, not 4"):
        audit(twenty, shared.by_range, 4)


def test_repair_rewrites_only_corrupted_fragments(twenty, layouts):
    # Simulate corruption by moving movie 4 to fragment 0 and dropping movie 9.
    wrong_fragment = F.expr("if(movieid = 4, 0, fragment)")
    for layout, corrupted_fragments in zip(layouts, ([0, 2], [0, 4])):
        table = layout.table
        original_rows = to_multiset(layout.read())
        corrupted_df = (
            layout.read().filter("movieid != 9").withColumn("fragment", wrong_fragment)
        )
        table.rewrite(corrupted_df, table.folders())
        unaffected_files = set(layout.read([1, 3]).inputFiles())
        with stopped_before(table.path.rpartition("/")[2], version=3):
            repair(twenty, layout, ORDER)
        assert repair(twenty, layout, ORDER) == corrupted_fragments
        assert to_multiset(layout.read()) == original_rows
        assert set(layout.read([1, 3]).inputFiles()) == unaffected_files
        assert repair(twenty, layout, ORDER) == []


def test_repair_backfills_missing_rows_from_base_table(spark, twenty, layouts):
    base_df = twenty.union(ratings(spark, [(2, 20, 4.5), (None, 21, float("nan"))]))
    assert [repair(base_df, layout, ORDER) for layout in layouts] == [[4], [0, 1]]
    for layout in layouts:
        verify_layout(base_df, layout, 5)
    assert layouts.round_robin.next_fragment == 2


def test_cofragments_support_partition_wise_join(spark, warehouse):
    left, right = cofragment(
        spark.range(0, 60), spark.range(40, 101), "id", "id", warehouse
    )
    assert left.scheme.bounds == right.scheme.bounds == (0, 20, 40, 60, 80, 100)
    assert set(to_multiset(join_fragments(left, right, range(1, 2)))) == {(1, 40, 40)}
    right.refragment(2)
    with pytest.raises(LayoutError, match="different bounds"):
        join_fragments(left, right)


def make_skewed_frame(session, key_type):
    """Build a 900-row DataFrame in which every third row has key 0."""
    return session.range(900).selectExpr(
        "id", f"cast(if(id % 3 = 0, 0, id) AS {key_type}) AS key"
    )


def test_join_salts_new_cofragments_without_scanning_for_hot_keys(strained):
    df = make_skewed_frame(strained, "int")
    lookup_df = strained.range(900)
    left, right = cofragment(df, lookup_df, "key", "id", Warehouse.temporary(strained))
    with mock.patch.object(
        type(df), "collect", side_effect=AssertionError("a job was run")
    ):
        joined_df = join_fragments(left, right)
    hot_hash = strained.sql("SELECT xxhash64(0L)").first()[0]
    assert "_left_salt" in get_physical_plan(joined_df) and str(
        hot_hash
    ) in get_physical_plan(joined_df)
    assert to_multiset(joined_df.drop("fragment")) == {
        (*row, row.key): 1 for row in df.collect()
    }


def test_join_salts_key_that_becomes_hot_after_cofragmenting(strained):
    uniform_df = strained.range(900).withColumn("key", F.col("id"))
    left, right = cofragment(
        uniform_df, uniform_df, "key", "key", Warehouse.temporary(strained)
    )
    assert "_salt" not in get_physical_plan(join_fragments(left, right))
    RangeLayout(left.table).insert(make_skewed_frame(strained, "bigint"))
    for layout in (left, RangeLayout(left.table)):
        assert "_left_salt" in get_physical_plan(join_fragments(layout, right))


@pytest.mark.parametrize(
    "lefts, rights",
    [
        ("array(1, 1, null, 7)", "array(null, 1L, 1L, 9007199254740993L)"),
        (
            "array(0.1F, 2F, float('nan'))",
            "array(2D, double('nan'), double('-inf'), -3D)",
        ),
        ("array(1.25, 30.00)", "array(30S, -4S)"),
        ("array(int(null))", "array(3, 3)"),
        ("slice(array(1), 1, 0)", "slice(array(1), 1, 0)"),
    ],
    ids=["repeated", "not finite", "decimal", "only nulls", "empty"],
)
def test_cofragments_handle_edge_case_join_keys(strained, lefts, rights):
    input_dfs = [
        strained.sql(f"SELECT explode({keys}) AS key") for keys in (lefts, rights)
    ]
    left, right = cofragment(*input_dfs, "key", "key", Warehouse.temporary(strained))
    assert left.scheme.bounds == right.scheme.bounds == shared_bounds(5, *input_dfs)
    pairs = product(*(df.dropna().collect() for df in input_dfs))
    expected = Counter((a.key, b.key) for a, b in pairs if a.key == b.key)
    assert to_multiset(join_fragments(left, right).drop("fragment")) == expected


def test_audit_uses_base_table_order_after_inserts(spark, odd_dir, warehouse):
    round_robin_insert(spark, odd_dir, warehouse.folder)
    paths = warehouse.path(BASE_TABLE), warehouse.path(ROUND_ROBIN_TABLE)
    assert repair_layout(spark, *paths) == "all fragments are sound"
    assert warehouse[BASE_TABLE].columns == ["userid", "movieid", "rating"]
