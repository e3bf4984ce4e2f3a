"""Test helpers for assertions and fault injection."""

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from cineshard.model import CHILD_TABLES, PARENT_TABLE_BY_KEY
from cineshard.sources import files
from cineshard.sources.warehouse import Warehouse


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples, normalizing NaNs so they compare equal."""
    return Counter(tuple("NaN" if v != v else v for v in row) for row in df.collect())


def column(df: DataFrame, name: str) -> list:
    return sorted(row[0] for row in df.select(name).collect())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total uncompressed bytes shuffled by its plan."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@contextmanager
def stopped_before(table: str, version: int = 1) -> Iterator[None]:
    """Make the block fail after ``table`` writes its data files but before it commits ``version``."""
    original_publish = files.publish_text

    def publish_or_fail(spark, path, text):
        if path.endswith(f"/{table}/_manifests/{version:010d}.json"):
            raise RuntimeError("stopped on purpose")
        original_publish(spark, path, text)

    with mock.patch.object(files, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def as_another_process() -> AbstractContextManager:
    """Simulate another process by temporarily clearing the set of paths this process owns."""
    return mock.patch.object(files, "_own_paths", set())


def count_orphans(warehouse: Warehouse) -> int:
    """Count the foreign key values in existing child tables that have no parent row."""
    rows_by_table = {name: warehouse[name].collect() for name in warehouse.names()}

    def get_distinct_ids(table: str, key: str) -> set[int]:
        return {row[key] for row in rows_by_table.get(table, [])}

    foreign_keys = [
        (spec.name, key) for spec in CHILD_TABLES for key in spec.foreign_keys
    ]
    return sum(
        len(
            get_distinct_ids(child, key)
            - get_distinct_ids(PARENT_TABLE_BY_KEY[key], key)
        )
        for child, key in foreign_keys
    )
