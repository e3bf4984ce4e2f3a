"""Test that multi-step jobs recover when interrupted and restarted."""

import pytest
from cineshard.errors import RejectedInputError
from cineshard.fragments.lookups import BASE_TABLE, RANGE_TABLE, REFUSED_TABLE
from cineshard.loading.ratings import quarantine_table_name
from cineshard.model import MODEL_TABLES
from cineshard.plain_sql import read_query_sql
from cineshard.plans import fragment_loads, queries
from cineshard.plans.fragment_loads import POINT_OUTPUT
from cineshard.plans.model_load import QUARANTINE_TABLE, load_staged_rows
from cineshard.sources import files
from cineshard.sources.datasets import Dataset
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset, count_orphans, stopped_before


def run_with_interruptions(
    query, data_dir, warehouse, failure_points, run_id="nightly"
):
    """Interrupt the query before each given write, rerun it to completion and verify the result."""
    for table, version in failure_points:
        with stopped_before(table, version):
            query(warehouse.spark, data_dir, warehouse.folder, run=run_id)
    result = query(warehouse.spark, data_dir, warehouse.folder, run=run_id)
    assert_matches_sql(result, connect(data_dir), read_query_sql(query))
    return result


@pytest.mark.parametrize("run", ["nightly", None])
def test_model_load(spark, odd_dir, warehouse, run):
    data = Dataset(spark, odd_dir)
    with stopped_before("movies"):
        queries.load_movie_model(spark, odd_dir, warehouse.folder, run=run)
    assert count_orphans(warehouse) == 0
    validation_results = run_with_interruptions(
        queries.load_movie_model, odd_dir, warehouse, [("tags", 1)], run
    )

    accepted_counts = to_multiset(
        validation_results.filter("verdict = 'accepted'").select("table_name")
    )
    for spec in MODEL_TABLES:
        assert warehouse[spec.name].dtypes == data[spec.name].dtypes
        assert (
            warehouse[spec.name].count()
            == data[spec.name].count() + accepted_counts[(spec.name,)]
        )
    staged_with_status = data["staged_rows"].join(
        validation_results.drop("table_name"), "row_id"
    )
    assert to_multiset(warehouse[QUARANTINE_TABLE]) == to_multiset(
        staged_with_status.filter("verdict != 'accepted'")
    )
    assert count_orphans(warehouse) == 0

    rerun_results = load_staged_rows(data["staged_rows"], warehouse)
    assert rerun_results.filter("verdict = 'accepted'").count() == 0


def test_strict_model_load(spark, odd_dir, warehouse):
    staged = Dataset(spark, odd_dir)["staged_rows"]
    with pytest.raises(RejectedInputError):
        load_staged_rows(staged, warehouse, strict=True)
    assert files.list_names(spark, warehouse.folder) == []
    load_staged_rows(staged.filter("table_name = 'taginfo'"), warehouse, strict=True)
    assert [warehouse[spec.name].count() for spec in MODEL_TABLES] == [
        0,
        0,
        1,
        0,
        0,
        0,
        0,
    ]


def test_report_tables(odd_dir, warehouse):
    run_with_interruptions(
        queries.build_report_tables, odd_dir, warehouse, [("query5", 1)]
    )
    assert {name: " ".join(warehouse[name].columns) for name in warehouse.names()} == {
        "query1": "name moviecount",
        "query2": "name rating",
        "temp1": "title countofratings",
        "query3": "title countofratings",
        "query4": "movieid title",
        "query5": "title average",
        "query6": "average",
        "query7": "average",
        "query8": "average",
        "query9": "movieid rating",
        "similarity": "m1 m2 s rating title",
        "recommendation": "title",
    }


@pytest.mark.parametrize("run", ["nightly", None])
def test_range_load_and_insert(spark, odd_dir, warehouse, run):
    failure_points = [(RANGE_TABLE, 1), (RANGE_TABLE, 2)]
    run_with_interruptions(
        queries.load_range_fragment_insert, odd_dir, warehouse, failure_points, run
    )
    is_invalid_rating = "rating IS NULL OR rating NOT BETWEEN 0 AND 5"
    assert to_multiset(warehouse[REFUSED_TABLE]) == to_multiset(
        Dataset(spark, odd_dir)["movierating"].filter(is_invalid_rating)
    )
    base = warehouse[BASE_TABLE]
    assert to_multiset(base.filter("rating BETWEEN 0 AND 5")) == to_multiset(
        warehouse[RANGE_TABLE].drop("fragment")
    )
    assert set(to_multiset(base.filter("rating NOT BETWEEN 0 AND 5"))) == {
        (3, 4, 5.04),
        (3, 5, -1.0),
    }


def test_lookup_export(odd_dir, warehouse):
    failure_points = [(RANGE_TABLE, 1), (POINT_OUTPUT, 1)]
    run_with_interruptions(
        queries.load_fragment_lookup_export, odd_dir, warehouse, failure_points
    )
    assert BASE_TABLE not in warehouse.names()
    assert warehouse[quarantine_table_name(BASE_TABLE)].count() == 20


def test_invalid_arguments_fail_before_any_write(spark, odd_dir, warehouse):
    data = Dataset(spark, odd_dir)
    lines = data["rating_lines"]
    feed = data["movierating"]
    invalid_calls = [
        lambda: fragment_loads.load_by_range(lines, feed, warehouse, 0),
        lambda: fragment_loads.load_round_robin(lines, feed, warehouse, 2.5),
        lambda: fragment_loads.load_and_export_lookups(lines, warehouse, 5, -1),
        lambda: fragment_loads.load_and_export_lookups(lines, warehouse, equal_to=6),
    ]
    for call in invalid_calls:
        with pytest.raises(ValueError):
            call()
    assert files.list_names(spark, warehouse.folder) == []
