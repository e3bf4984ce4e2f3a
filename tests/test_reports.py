import shutil
from decimal import Decimal

import pytest

from cineshard.integrity.cascade import exclude_deleted_rows
from cineshard.plain_sql import read_query_sql
from cineshard.reports import queries, titles
from cineshard.sources.datasets import Dataset
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse
from cineshard.streaming.queries import stream_genre_avg_rating
from tests import odd_rows
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset, column, get_physical_plan, stopped_before


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, warehouse):
    data = Dataset(spark, odd_dir)
    rebuild_warehouse = Warehouse.temporary(spark)
    refresh_args = data, data["delete_requests"], warehouse, Batch("march")
    titles.store_title_report(data, warehouse)
    with stopped_before(titles.REPORT_TABLE, version=2):
        titles.refresh_title_report(*refresh_args)
    changes = [
        to_multiset(titles.refresh_title_report(*refresh_args)) for _ in range(2)
    ]
    assert changes[0] and changes[0] == changes[1]

    remaining = exclude_deleted_rows(data["ratings"], data["delete_requests"])
    titles.store_title_report(
        {"ratings": remaining, "movies": data["movies"]}, rebuild_warehouse
    )
    assert to_multiset(warehouse[titles.REPORT_TABLE]) == to_multiset(
        rebuild_warehouse[titles.REPORT_TABLE]
    )


def test_frequently_rated_threshold_is_inclusive(spark, odd_dir):
    max_count = column(queries.frequently_rated(spark, odd_dir, 1), "countofratings")[
        -1
    ]
    assert queries.frequently_rated(spark, odd_dir, max_count).count() == 1
    assert queries.frequently_rated(spark, odd_dir, max_count + 1).count() == 0


def test_unknown_genre_returns_no_movies_and_null_mean(spark, odd_dir):
    assert queries.movies_in_genre(spark, odd_dir, "COMEDY").count() == 0
    assert to_multiset(queries.avg_rating_in_genre(spark, odd_dir, "COMEDY")) == {
        (None,): 1
    }
    assert to_multiset(
        queries.avg_rating_excluding(spark, odd_dir, "Comedy", "Comedy")
    ) == {(None,): 1}


def test_rating_counts_once_per_genre_id_despite_duplicate_links(spark, tmp_path):
    timestamp = odd_rows.tables()["movierating"][0][-1]
    tables = {
        "genres": [(1, "Comedy"), (2, "Comedy")],
        "hasagenre": [(10, 1), (10, 1), (10, 2), (11, 1)],
        "ratings": [(1, 10, Decimal("5.0"), 0), (1, 11, Decimal("2.0"), 0)],
        "movierating": [
            (1, 1, 10, 5.0, timestamp, timestamp),
            (2, 1, 11, 2.0, timestamp, timestamp),
        ],
    }
    for name, rows in tables.items():
        odd_rows.write_rows(tmp_path / f"{name}.parquet", name, rows)
    assert to_multiset(queries.genre_avg_rating(spark, str(tmp_path))) == {
        ("Comedy", 4.0): 1
    }
    assert to_multiset(stream_genre_avg_rating(spark, str(tmp_path))) == {
        ("Comedy", 3, 4.0): 1
    }


def test_avg_rating_in_both_ignores_genre_order(spark, odd_dir):
    swapped = queries.avg_rating_in_both(spark, odd_dir, "Romance", "Comedy")
    assert to_multiset(swapped) == to_multiset(
        queries.avg_rating_in_both(spark, odd_dir)
    )


def test_user_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(userid,7)" in get_physical_plan(
        queries.user_ratings(spark, odd_dir, 7)
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.genre_avg_rating,
        queries.title_avg_rating,
        queries.avg_rating_in_both,
        queries.genre_pair_ratings,
        queries.top_movies_per_genre,
        queries.genre_box_office,
    ],
)
def test_ratings_are_column_pruned_and_partially_aggregated_before_shuffle(
    strained, odd_dir, report
):
    plan_lines = get_physical_plan(report(strained, odd_dir)).splitlines()
    (scan_index,) = (i for i, line in enumerate(plan_lines) if "rating:decimal" in line)
    assert plan_lines[scan_index].endswith(
        "ReadSchema: struct<movieid:bigint,rating:decimal(2,1)>"
    )
    downstream_op = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if "Exchange" in line or "Agg" in line
    )
    assert "partial_sum" in downstream_op


def test_user_profiles_use_bounded_partition_sizes(cramped, odd_dir, tmp_path):
    data_dir = shutil.copytree(odd_dir, tmp_path / "data")
    ratings = odd_rows.tables()["ratings"]
    ratings = ratings + [
        (ratings[0][0], 5000 + i, Decimal(i % 6), 1) for i in range(600)
    ]
    odd_rows.write_rows(data_dir / "ratings.parquet", "ratings", ratings)
    profiles = queries.user_profiles(cramped, str(data_dir))
    assert profiles.rdd.getNumPartitions() >= len(ratings) / 40
    assert_matches_sql(
        profiles, connect(data_dir), read_query_sql(queries.user_profiles)
    )
