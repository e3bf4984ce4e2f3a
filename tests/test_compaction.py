import math
from collections import defaultdict
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from cineshard.cli import main
from cineshard.fragments.compaction import compact_layout, with_file_numbers
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.fragments.schemes import equal_width_scheme
from cineshard.sources.tables import Batch, Table
from tests.helpers import as_another_process, to_multiset, stopped_before


def ratings(spark, row_count):
    """Build mostly duplicate rows whose column names collide with those used by compaction."""
    df = spark.range(row_count, numPartitions=3).selectExpr(
        "if(id % 4 = 0, id, NULL) AS file"
    )
    return df.selectExpr(
        "file", "'x' AS stored", "coalesce(file % 5 + 0.5D, 3D) AS rating"
    )


def rows_per_file(layout):
    sizes = defaultdict(list)
    for file in sorted(Path(layout.table.path).glob("_write=*/*/*.parquet")):
        sizes[int(file.parent.name.partition("=")[2])].append(
            pq.read_metadata(file).num_rows
        )
    return sizes


@pytest.fixture(params=["range", "round_robin"])
def layout(request, spark, warehouse):
    df = ratings(spark, 61)
    table = warehouse.table("layout")
    if request.param == "range":
        built_layout = RangeLayout.build(df, table, equal_width_scheme())
        order_args = []
    else:
        built_layout = RoundRobinLayout.build(df, table, ["file"])
        order_args = [["file"]]
    for batch_id in range(2):
        built_layout.insert(df, *order_args, Batch("feed", batch_id))
    return built_layout


def test_compaction_resizes_files_and_preserves_rows_and_metadata(layout):
    rows = to_multiset(layout.read())
    properties = layout.table.properties()
    for target in (1000, 16):
        with as_another_process():
            main(["merge_small_files", layout.table.path, "--target-rows", str(target)])
        for sizes in rows_per_file(layout).values():
            assert (
                len(sizes) <= math.ceil(sum(sizes) / target)
                and max(sizes) <= 2 * target
            )
        assert (
            to_multiset(layout.read()) == rows and compact_layout(layout, target) == []
        )
    assert layout.table.properties() == properties and layout.table.holds(
        Batch("feed", 1)
    )
    on_disk = {
        (f, n): size
        for f, s in rows_per_file(layout).items()
        for n, size in enumerate(s)
    }
    assert (
        to_multiset(with_file_numbers(layout).select("fragment", "file_number"))
        == on_disk
    )


def test_compaction_recovers_from_interruption_before_or_after_manifest_commit(layout):
    rows = to_multiset(layout.read())
    with stopped_before("layout", version=4):
        compact_layout(layout)
    assert to_multiset(layout.read()) == rows
    with mock.patch.object(Table, "_clear"):
        compact_layout(layout)
    with as_another_process():
        compact_layout(layout)
    assert to_multiset(layout.read()) == rows
    assert [len(sizes) for sizes in rows_per_file(layout).values()] == [1] * 5


def test_compaction_skips_files_at_target_size(strained, tmp_path):
    df = strained.range(40, numPartitions=4).selectExpr("3D AS rating")
    layout = RangeLayout.build(df, Table(strained, str(tmp_path)), equal_width_scheme())
    initial_folders = layout.table.folders()
    for _ in range(3):
        layout.insert(df.limit(2))
    assert compact_layout(layout, 10) == [2]
    assert layout.table.folders()[:-1] == initial_folders
    assert sorted(rows_per_file(layout)[2]) == [6, 10, 10, 10, 10]
