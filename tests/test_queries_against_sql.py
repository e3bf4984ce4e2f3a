"""Compare every query with its reference SQL.

Queries run on sample data, edge-case data (with broadcast joins disabled) and empty tables.
"""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from cineshard.catalog import all_queries
from cineshard.plain_sql import read_query_sql
from tests.comparing import assert_matches_sql, connect
from tests.helpers import get_physical_plan

QUERIES = all_queries()
SETUPS = {
    "sample": ("spark", "small_dir"),
    "odd": ("strained", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def assert_no_cross_join(df):
    plan = get_physical_plan(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def with_plan_checks(method_name):
    """Patch a DataFrameWriter method to check the plan of every write for cross joins.

    A query's result may be just a scan of its written output, so its plan alone is not enough.
    """
    original_write = getattr(DataFrameWriter, method_name)

    def check_and_write(writer, *args, **kwargs):
        assert_no_cross_join(writer._df)
        return original_write(writer, *args, **kwargs)

    return mock.patch.object(DataFrameWriter, method_name, check_and_write)


@pytest.fixture(scope="module", params=SETUPS)
def outcomes(request):
    """Yield the reference database connection and a future per selected query for one setup.

    Queries run concurrently to save time.
    """
    session, data_dir = map(request.getfixturevalue, SETUPS[request.param])
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    ]

    def run_query(name):
        result = QUERIES[name](session, data_dir)
        assert_no_cross_join(result)
        return result.toArrow()

    with with_plan_checks("save"), with_plan_checks("parquet"), ThreadPoolExecutor(
        5
    ) as pool:
        yield connect(data_dir), {
            name: pool.submit(run_query, name) for name in selected
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name):
    connection, futures = outcomes
    actual = futures[name].result()
    sql = read_query_sql(QUERIES[name])
    if sql is not None:
        assert_matches_sql(actual, connection, sql)
