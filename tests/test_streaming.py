"""Test streaming queries with edge-case rows, out-of-order batches and mid-batch restarts."""

import random
from pathlib import Path

import pytest

from cineshard.fragments.audit import verify_layout
from cineshard.fragments.lookups import RANGE_TABLE, ROUND_ROBIN_TABLE
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.plain_sql import read_query_sql
from cineshard.sources.datasets import Dataset
from cineshard.sources.tables import Table
from cineshard.streaming import inserts, queries, reports
from cineshard.streaming.recommenders import LiveRecommender
from tests import odd_rows
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset, column, stopped_before

STREAMED_TABLES = ("movierating", "rating_lines", "delete_requests")


class StreamingDataset:
    """Edge-case dataset whose streamed tables are shuffled and delivered in three batches."""

    def __init__(self, folder):
        self.folder = folder
        self.tables = odd_rows.tables()
        for name, rows in self.tables.items():
            if name in STREAMED_TABLES:
                random.Random(5).shuffle(rows)
            else:
                odd_rows.write_rows(folder / f"{name}.parquet", name, rows)

    def deliver(self, batch_id):
        for name in STREAMED_TABLES:
            path = self.folder / f"{name}.parquet" / f"{batch_id}.parquet"
            odd_rows.write_rows(path, name, self.tables[name][batch_id::3])

    def run(self, query, warehouse, stop_before, version=2):
        """Process the first batch, interrupt the second, then restart after delivering the third."""
        query_args = warehouse.spark, str(self.folder), warehouse.folder
        self.deliver(0)
        query(*query_args)
        self.deliver(1)
        with stopped_before(stop_before, version):
            query(*query_args)
        self.deliver(2)
        result_df = query(*query_args)
        if read_query_sql(query) is not None:
            assert_matches_sql(result_df, connect(self.folder), read_query_sql(query))
        return result_df


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamingDataset(tmp_path / "data")


@pytest.mark.parametrize(
    ("query", "stop_before"),
    [
        (queries.stream_genre_avg_rating, "genre_ratings"),
        (queries.stream_frequently_rated, "frequent_titles"),
        (queries.stream_score_ratings, "scored_ratings"),
    ],
)
def test_results_are_unaffected_by_batching_and_restarts(
    arrivals, warehouse, query, stop_before
):
    assert arrivals.run(query, warehouse, stop_before).count() > 0


def test_daily_averages_quarantine_rows_past_allowed_lateness(arrivals, warehouse):
    arrivals.run(queries.stream_daily_movie_ratings, warehouse, reports.TOO_LATE_TABLE)
    reference_sql = """
        SELECT DISTINCT * FROM movierating
        WHERE movieid IS NOT NULL AND rating BETWEEN 0 AND 5
          AND received_at > rated_at + INTERVAL 168 HOUR
    """
    assert_matches_sql(
        warehouse[reports.TOO_LATE_TABLE], connect(arrivals.folder), reference_sql
    )


def test_range_inserts(arrivals, warehouse):
    arrivals.run(queries.stream_range_insert, warehouse, inserts.RANGE_BASE_TABLE)
    base_df = warehouse[inserts.RANGE_BASE_TABLE]
    quarantined_df = warehouse[inserts.QUARANTINE_TABLE]
    verify_layout(base_df, RangeLayout(warehouse.table(RANGE_TABLE)), 5)
    assert base_df.count() + quarantined_df.count() == len(
        arrivals.tables["movierating"]
    )


def test_lookups_read_only_committed_batches(spark, arrivals, warehouse):
    query_args = spark, str(arrivals.folder), warehouse.folder
    arrivals.deliver(0)
    queries.stream_range_insert(*query_args)
    layout = RangeLayout(warehouse.table(RANGE_TABLE))
    first_batch_rows = to_multiset(layout.between(4, 5))
    arrivals.deliver(1)
    with stopped_before(RANGE_TABLE, version=3):
        queries.stream_range_insert(*query_args)
    assert first_batch_rows and to_multiset(layout.between(4, 5)) == first_batch_rows


def test_round_robin_inserts(spark, arrivals, warehouse):
    result_df = arrivals.run(
        queries.stream_round_robin_insert, warehouse, ROUND_ROBIN_TABLE, 3
    )
    layout = RoundRobinLayout(warehouse.table(ROUND_ROBIN_TABLE))
    source_df = Dataset(spark, str(arrivals.folder))["movierating"].drop(
        "rated_at", "received_at"
    )
    verify_layout(source_df, layout, 5)
    assert to_multiset(warehouse[inserts.ROUND_ROBIN_BASE_TABLE]) == to_multiset(
        source_df
    )
    assert column(result_df, "position") == list(range(source_df.count()))
    batches = (arrivals.tables["movierating"][batch_id::3] for batch_id in range(3))
    expected_order = [seq for rows in batches for seq in sorted(row[0] for row in rows)]
    assert [row.seq for row in result_df.sort("position").collect()] == expected_order


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path.name
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }
