import math
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cineshard.errors import RejectedInputError
from cineshard.functions.numbers import is_valid_rating
from cineshard.integrity.cascade import (
    copy_model_with_deletes,
    delete_from_model,
    find_rows_to_delete,
    exclude_deleted_rows,
)
from cineshard.integrity.feed import (
    UNUSABLE_TABLE,
    merge_feed,
    rounded_rating,
    is_rounded_rating_valid,
)
from cineshard.integrity.queries import (
    audit_stored_model,
    check_foreign_key,
    check_primary_key,
    upsert_ratings,
)
from cineshard.integrity.staging import conform_staged_rows
from cineshard.model import MODEL_TABLES
from cineshard.plain_sql import read_query_sql
from cineshard.plans.queries import load_movie_model
from cineshard.sources.datasets import Dataset
from cineshard.sources.literals import literal_frame
from tests import odd_rows
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset, column, count_orphans, stopped_before


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def test_conform_returns_typed_rows_per_table(data, warehouse):
    tables = conform_staged_rows(data["staged_rows"], warehouse)
    for spec in MODEL_TABLES:
        assert tables[spec.name].drop("row_id").dtypes == data[spec.name].dtypes
    actual = [
        row.rating
        for row in tables["ratings"].filter("userid = 69").sort("row_id").collect()
    ]
    rounded = ["4.3", "5.0", "5.1", "0.0", "-0.1", "9.9", "3.0", "5.0", "4.5"]
    assert actual == [*map(Decimal, rounded), None]
    assert column(tables["movies"], "movieid") == [91, 91]


def test_strict_conform_rejects_invalid_input_without_writing(data, warehouse):
    with pytest.raises(RejectedInputError):
        conform_staged_rows(data["staged_rows"], warehouse, strict=True)
    assert warehouse.names() == []


@pytest.mark.parametrize("query", [check_foreign_key, upsert_ratings, load_movie_model])
def test_small_batch_against_large_model_matches_sql(
    spark, medium_dir, tmp_path, query
):
    for spec in MODEL_TABLES:
        shutil.copy(f"{medium_dir}/{spec.name}.parquet", tmp_path)
    for name in ("staged_rows", "movierating"):
        batch = pq.read_table(f"{medium_dir}/{name}.parquet").slice(0, 200)
        pq.write_table(batch, tmp_path / f"{name}.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    assert_matches_sql(
        query(session, str(tmp_path)), connect(tmp_path), read_query_sql(query)
    )


def test_deleted_plus_retained_rows_equal_original_table(strained, odd_dir):
    data = Dataset(strained, odd_dir)
    df = data["movierating"]
    requests_df = data["delete_requests"]
    deleted = to_multiset(find_rows_to_delete(df, requests_df))
    assert deleted and deleted + to_multiset(
        exclude_deleted_rows(df, requests_df)
    ) == to_multiset(df)


def test_interrupted_delete_leaves_no_orphans_and_completes_on_retry(data, warehouse):
    requests_df = data["delete_requests"]
    copy_model_with_deletes(data, requests_df.limit(0), warehouse)
    for table in ("tags", "movies"):
        with stopped_before(table, version=2):
            delete_from_model(warehouse, requests_df)
        assert count_orphans(warehouse) == 0
    delete_from_model(warehouse, requests_df)
    for spec in MODEL_TABLES:
        assert to_multiset(warehouse[spec.name]) == to_multiset(
            exclude_deleted_rows(data[spec.name], requests_df)
        )


def test_merge_feed_is_idempotent(data, warehouse):
    merge_feed(data["movierating"], data, warehouse)
    ratings = to_multiset(warehouse["ratings"])
    rejected = to_multiset(warehouse[UNUSABLE_TABLE])
    assert {row[-1] for row in rejected} == {"not_null", "domain", "foreign_key"}
    merged = {
        "users": data["users"],
        "movies": data["movies"],
        "ratings": warehouse["ratings"],
    }
    merge_feed(data["movierating"], merged, warehouse)
    assert (
        to_multiset(warehouse["ratings"]),
        to_multiset(warehouse[UNUSABLE_TABLE]),
    ) == (ratings, rejected)


def test_audit_counts_constraint_violations_in_stored_tables(spark, tmp_path):
    tables = odd_rows.tables()
    # These rows intentionally violate the model's constraints.
    tables["users"] += [(1, "again"), (500, None), (501, "x" * 256)]
    tables["ratings"] += [(404, 404, Decimal("5.1"), 1), (None, 0, Decimal("-0.1"), 1)]
    tables["hasagenre"] += [(0, 404)] * 3
    for spec in MODEL_TABLES:
        odd_rows.write_rows(
            tmp_path / f"{spec.name}.parquet", spec.name, tables[spec.name]
        )
    counts_df = audit_stored_model(spark, str(tmp_path))
    violations = {
        row.table_name: row[2:] for row in counts_df.collect() if any(row[2:])
    }
    assert violations == {
        "users": (1, 1, 0, 1, 0),
        "ratings": (1, 0, 2, 0, 2),
        "hasagenre": (0, 0, 0, 2, 3),
    }
    assert_matches_sql(counts_df, connect(tmp_path), read_query_sql(audit_stored_model))


def test_feed_rating_validation_matches_rounding_at_boundaries(spark):
    edges = [
        math.nextafter(edge, towards)
        for edge in (-0.05, 5.05)
        for towards in (-9, edge, 9)
    ]
    values = [*edges, -0.0, 5.0, 1e300, math.inf, -math.inf, math.nan]
    feed_df = literal_frame(spark, [(value,) for value in values], "rating double")
    validity_df = feed_df.select(
        is_rounded_rating_valid(), is_valid_rating(rounded_rating())
    )
    assert to_multiset(validity_df) == {(True, True): 4, (False, False): 8}


@pytest.mark.parametrize(("stored", "asked"), [("int", "bigint"), ("bigint", "int")])
def test_deletes_hot_key_with_mismatched_integer_types(strained, stored, asked):
    df = strained.range(90, numPartitions=6)
    df = df.withColumn("movieid", F.expr("if(id % 3 = 0, 0, id)").cast(stored))
    requests_df = literal_frame(strained, [(0,), (1,)], f"movieid {asked}")
    assert column(exclude_deleted_rows(df, requests_df), "id") == [
        i for i in range(2, 90) if i % 3
    ]


def test_primary_key_check_scales_partitions_with_row_count(cramped, odd_dir, tmp_path):
    data_dir = shutil.copytree(odd_dir, tmp_path / "data")
    ratings = odd_rows.tables()["ratings"]
    skewed_ratings = ratings + ratings[:1] * 1000
    odd_rows.write_rows(data_dir / "ratings.parquet", "ratings", skewed_ratings)
    duplicates_df = check_primary_key(cramped, str(data_dir))
    assert duplicates_df.rdd.getNumPartitions() >= len(skewed_ratings) / 40
    assert_matches_sql(
        duplicates_df, connect(data_dir), read_query_sql(check_primary_key)
    )
