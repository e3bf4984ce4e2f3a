import math
import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from cineshard.functions.columns import stable_row_hash
from cineshard.operators import queries
from cineshard.operators.components import label_connected_components
from cineshard.operators.cooccurrence import compute_cooccurrences
from cineshard.operators.joins import join_tables, join_with_suffix
from cineshard.operators.ordering import (
    RANK,
    RUN,
    add_row_numbers,
    sort_table,
    sort_into_runs,
)
from cineshard.operators.pairs import tiled_cross_join
from cineshard.operators.quantiles import compute_exact_quantiles
from cineshard.operators.ranking import top_per_group
from cineshard.operators.running import with_running_totals
from cineshard.operators.sizing import prune_lookup, split_by_keys
from cineshard.operators.skew import find_hot_keys, salted_join
from cineshard.sources.datasets import Dataset
from cineshard.sources.literals import literal_frame
from tests.helpers import to_multiset, column, get_physical_plan


def make_skewed_frame(spark, num_rows=900):
    """Build a DataFrame where a third of the keys are 0, a sixth null and the rest unique."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id"))
    return spark.range(num_rows, numPartitions=12).withColumn("key", key)


def largest_partition_share(df):
    sizes = column(df.groupBy(F.spark_partition_id()).count(), "count")
    return sizes[-1] / sum(sizes)


def sort_key(value):
    return (2, 0) if value is None else (1, 0) if math.isnan(value) else (0, value)


def test_salting_distributes_hot_keys_across_partitions(strained):
    df = make_skewed_frame(strained, 6_000)
    hot_keys = find_hot_keys(df, "key")
    assert set(to_multiset(df.where(hot_keys.is_hot()).select("key"))) == {
        (0,),
        (None,),
    }
    assert largest_partition_share(df.repartition(64, "key")) > 1 / 3
    assert (
        largest_partition_share(
            hot_keys.split(df, "salt").repartition(64, "key", "salt")
        )
        < 1 / 8
    )


def test_salting_is_deterministic_regardless_of_row_order(strained):
    df = make_skewed_frame(strained)
    hot_keys = find_hot_keys(df, "key")
    reordered = df.sortWithinPartitions(F.desc("id"))
    assert to_multiset(hot_keys.split(df, "salt")) == to_multiset(
        hot_keys.split(reordered, "salt")
    )


def test_hot_key_detection_skips_small_tables(spark):
    assert not find_hot_keys(make_skewed_frame(spark), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    rows = [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    lookup = literal_frame(strained, rows, "key long, v string")
    joined = salted_join(make_skewed_frame(strained), lookup, "key", how)
    assert "_salt" in get_physical_plan(joined)
    assert to_multiset(joined) == to_multiset(
        make_skewed_frame(strained).join(lookup, "key", how)
    )


def test_prune_lookup_broadcasts_small_batch(spark):
    lookup = spark.range(5_000_000)
    batch = spark.range(-2, 3)
    pruned = prune_lookup(lookup, batch, "id")
    assert "BroadcastHashJoin" in get_physical_plan(pruned)
    assert column(pruned, "id") == [0, 1, 2]
    assert prune_lookup(lookup, lookup, "id") is lookup


def test_split_by_keys_avoids_shuffling_unmatched_rows_for_small_batch(spark):
    table = spark.range(5_000_000)
    batch = spark.range(-2, 3)
    candidates, unmatched = split_by_keys(table, batch, "id")
    assert column(candidates, "id") == [0, 1, 2] and unmatched.count() == 4_999_997
    assert "BroadcastHashJoin" in get_physical_plan(unmatched)
    candidates, unmatched = split_by_keys(table, table, "id")
    assert candidates is table and unmatched.isEmpty()


def test_salting_splits_hot_key_in_single_input_partition(strained):
    df = strained.range(900, numPartitions=1).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    bucket_counts = (
        find_hot_keys(df, "key").split(df, "piece").groupBy("key", "piece").count()
    )
    assert column(bucket_counts, "count")[-1] < 900 / 16


def test_sort_distributes_ties_in_single_input_partition_across_runs(spark):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS key"
    )
    assert largest_partition_share(sort_into_runs(df, ["key"])) < 0.25


def test_stable_row_hash_ignores_double_and_map_columns(spark):
    df = spark.range(2).selectExpr(
        "7 AS key", "id / 3 AS total", "map(1, id) AS extras"
    )
    assert df.select(stable_row_hash(df)).distinct().count() == 1


def test_join_with_hot_key_on_both_sides(strained):
    left = make_skewed_frame(strained, 120)
    right = make_skewed_frame(strained, 60).withColumn("key", F.expr("int(key)"))
    joined = join_with_suffix(left, right, "key", "key")
    assert joined.dtypes == [*left.dtypes, ("id1", "bigint"), ("key1", "int")]
    assert "_left_salt" in get_physical_plan(
        joined
    ) and "_right_salt" in get_physical_plan(joined)
    pairs = product(left.dropna().collect(), right.collect())
    assert to_multiset(joined) == Counter((*a, *b) for a, b in pairs if a.key == b.key)


def test_join_rejects_column_name_collision_before_writing(spark, warehouse):
    left = spark.range(1).withColumn("ID1", F.lit(0))
    with pytest.raises(ValueError, match="id1"):
        join_tables(left, spark.range(1), "id", "id", warehouse.table("out"))
    assert warehouse.names() == []


def test_sort_distributes_hot_key_across_runs(spark):
    df = make_skewed_frame(spark, 400_000).select("key")
    runs = sort_into_runs(df, ["key"])
    assert "SinglePartition" not in get_physical_plan(runs)
    assert (
        largest_partition_share(runs) < 1 / spark.sparkContext.defaultParallelism + 0.08
    )

    numbered, row_count = add_row_numbers(df, ["key"], start=10)
    ordered = numbered.toPandas().sort_values("position")
    assert row_count == 400_000 and list(ordered.position) == list(range(10, 400_010))
    assert ordered.key.fillna(math.inf).is_monotonic_increasing


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_parallel_sort(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = queries.parallel_sort(spark, data_dir)
    rows = result.sort("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    assert [sort_key(row.rating) for row in rows] == sorted(
        sort_key(row.rating) for row in rows
    )
    assert to_multiset(result.drop("position")) == to_multiset(
        Dataset(spark, data_dir)["movierating"]
    )


def test_join_then_sort(strained, odd_dir):
    data = Dataset(strained, odd_dir)
    result = queries.join_then_sort(strained, odd_dir)
    rows = result.sort("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    assert [sort_key(r.collection1) for r in rows] == sorted(
        sort_key(r.collection1) for r in rows
    )
    joined = data["movierating"].join(data["boxoffice"], "movieid")
    expected = joined.select(
        "seq", "userid", "movieid", "rating", "market", "collection"
    )
    assert to_multiset(result.drop("position")) == to_multiset(expected)


def test_sorted_table_order_is_recoverable_from_run_and_rank(spark, warehouse):
    df = literal_frame(spark, [("b",), (None,), ("a",), ("b",)], "`the.name` string")
    sort_table(spark.range(9), "id", warehouse.table("out"))
    sort_table(df, "the.name", warehouse.table("out"))
    assert [row[0] for row in warehouse["out"].sort(RUN, RANK).collect()] == [
        "a",
        "b",
        "b",
        None,
    ]


@pytest.mark.parametrize("spread", ["hot groups", "all groups"])
def test_running_totals_carry_over_between_runs(strained, spread):
    group = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 999)
    df = strained.range(200_000).select(
        "id", group.alias("g"), (F.col("id") % 7).alias("v")
    )
    key = "g" if spread == "all groups" else find_hot_keys(df, "g")
    actual = (
        with_running_totals(df, key, ["id"], ["v"], ["id"]).toPandas().sort_values("id")
    )
    groups = actual.groupby("g")
    assert (actual.v_before == groups.v.cumsum() - actual.v).all()
    assert (actual.v_total == groups.v.transform("sum")).all()
    assert actual.id_previous.equals(groups.id.shift())


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top = top_per_group(make_skewed_frame(spark), "key", [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top).split("Exchange")[1]
    assert set(to_multiset(top.where("key = 0").select("id", "place"))) == {
        (897, 1),
        (894, 2),
    }


def test_tiled_cross_join_with_multiple_tiles(strained):
    pairs = tiled_cross_join(
        strained.range(30), strained.range(11).toDF("other"), tile_rows=3
    )
    assert to_multiset(pairs) == Counter(product(range(30), range(11)))


@pytest.mark.parametrize("tile_rows", [3, 512])
def test_cooccurrences_match_brute_force_counts(spark, tile_rows):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    groups = [
        {item: rng.randrange(9) for item in range(-3, 14) if rng.random() < 0.5}
        for _ in range(16)
    ]
    sizes = Counter(item for group in groups for item in group)
    rows = [
        (g, len(x), i, sizes[i], w, 4)
        for g, x in enumerate(groups)
        for i, w in x.items()
    ]
    schema = (
        "group int, group_size int, item int, item_size int, weight int, needed int"
    )
    actual = compute_cooccurrences(
        literal_frame(session, rows, schema), tile_rows
    ).collect()

    expected = []
    for a, b in combinations(sorted(sizes), 2):
        products = [
            group[a] * group[b] for group in groups if a in group and b in group
        ]
        if len(products) >= 4:
            expected.append((a, b, len(products), sum(products)))
    assert sorted((*sorted(row[:2]), *row[2:]) for row in actual) == expected


@pytest.mark.parametrize("remnant_edges", [0, 1_000])
def test_connected_components_of_chain_and_star_graphs(strained, remnant_edges):
    chain = [(i, i + 1) for i in range(60)]
    star = [(-1, -leaf) for leaf in range(2, 40)] + [(-2, -1), (-2, -2)]
    edges = literal_frame(strained, [*chain, *star, (100, 101)], "a long, b long")
    components = (
        label_connected_components(edges, remnant_edges)
        .groupBy("label")
        .agg(F.collect_list("node"))
    )
    actual = sorted(sorted(nodes) for _, nodes in components.collect())
    assert actual == [list(range(-39, 0)), list(range(61)), [100, 101]]


def test_exact_quantiles(spark):
    values = [(v,) for v in (7.0, None, math.nan, math.inf, 1.0, 1.0, 1.0, 3.0, -2.0)]
    df = literal_frame(spark, values, "v double")
    assert compute_exact_quantiles(df, "v", 4) == [-2.0, 1.0, 1.0, 3.0, 7.0]
    assert compute_exact_quantiles(df.limit(0), "v", 4) == []


def test_broadcast_join_distributes_high_fanout_key(spark):
    left = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id < 5000, 0, id) AS key"
    )
    right = spark.range(2_000).selectExpr("0L AS key")
    joined = join_with_suffix(left, right, "key", "key")
    assert "SortMergeJoin" not in get_physical_plan(joined)
    assert joined.count() == 10_000_000 and largest_partition_share(joined) < 2 / 8


def test_sorted_table_can_be_sorted_again(spark, warehouse):
    sort_table(
        spark.range(5).selectExpr("id", "-id AS Position"),
        "id",
        warehouse.table("once"),
    )
    result = sort_table(warehouse["once"], "Position", warehouse.table("twice"))
    assert result.columns == ["position_", "id", "Position", RUN, RANK]
    assert [row[:2] for row in sorted(result.collect())] == list(
        enumerate([4, 3, 2, 1, 0])
    )
