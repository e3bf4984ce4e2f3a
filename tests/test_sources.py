import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from cineshard.errors import TableExistsError, TableNotFoundError
from cineshard.fragments.ranges import RangeLayout
from cineshard.session import run_concurrently
from cineshard.sources import files
from cineshard.sources.datasets import Dataset
from cineshard.sources.exports import export_text, read_export
from cineshard.sources.keyed import (
    BUCKET_BYTES_SETTING,
    KeyedTable,
    RepeatedLookup,
    newest,
    make_sum_combiner,
)
from cineshard.sources.literals import literal_frame
from cineshard.sources.rating_files import read_ordered_lines
from cineshard.sources.scratch import saved, scratch_scope, get_shared_folder
from cineshard.sources.tables import Batch
from tests.helpers import to_multiset, column, stopped_before

EARLIER_PROCESS_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.schemes import equal_width_scheme
from cineshard.sources.exports import export_text
from cineshard.sources.warehouse import Warehouse

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
output = Warehouse(spark, sys.argv[1])
rows = spark.range(20).selectExpr("id AS userid", "id / 4 AS rating")
export_text(rows, output.path("export"))
for name in ("refragmented", "thinned"):
    RangeLayout.build(rows, output.table(name), equal_width_scheme())
"""


@pytest.fixture
def tiny_buckets(spark):
    spark.conf.set(BUCKET_BYTES_SETTING, "40000")
    yield
    spark.conf.unset(BUCKET_BYTES_SETTING)


def ones(spark, num_rows):
    return spark.range(num_rows).select(
        F.xxhash64("id").alias("key"), F.lit(1).alias("n")
    )


def test_write_modes(spark, warehouse):
    warehouse.store("numbers", spark.range(3))
    with pytest.raises(TableExistsError):
        warehouse.store("numbers", spark.range(9))
    assert column(warehouse.store("numbers", spark.range(2), "append"), "id") == [
        0,
        0,
        1,
        1,
        2,
    ]
    filtered_df = warehouse["numbers"].filter("id > 0")
    assert column(warehouse.store("numbers", filtered_df, "replace"), "id") == [1, 1, 2]
    with pytest.raises(ValueError, match="mode"):
        warehouse.store("numbers", filtered_df, "overwrite")


def test_stored_table_is_queryable_by_name(spark, warehouse):
    warehouse.store("numbers", spark.range(4))
    assert warehouse.names() == ["numbers"]
    assert warehouse.sql("SELECT sum(id) FROM {numbers}", "numbers").first()[0] == 6
    assert Dataset(spark, warehouse.folder)["numbers"].count() == 4
    warehouse.table("numbers").drop()
    assert warehouse.names() == []
    with pytest.raises(TableNotFoundError):
        warehouse["numbers"]


def test_append_matches_columns_by_name_and_enforces_types(spark, warehouse):
    warehouse.store("pairs", spark.sql("SELECT 1 AS a, 'x' AS `b.c`"))
    appended_df = warehouse.store(
        "pairs", spark.sql("SELECT 'y' AS `b.c`, 2 AS a"), "append"
    )
    assert set(to_multiset(appended_df)) == {(1, "x"), (2, "y")}
    with pytest.raises(ValueError, match="columns"):
        warehouse.store("pairs", spark.sql("SELECT 1L AS a, 'x' AS `b.c`"), "append")


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_failed_write_preserves_existing_data(spark, warehouse, mode):
    warehouse.store("numbers", spark.range(2))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "broken").isNull()
    )
    with pytest.raises(Exception, match="broken"):
        warehouse.store("numbers", failing_df, mode)
    with stopped_before("numbers", version=2):
        warehouse.store("numbers", spark.range(100), mode)
    assert column(warehouse["numbers"], "id") == [0, 1]


def test_batch_retries_are_idempotent(spark, warehouse):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b"),
        Batch("a", 1),
    ):
        warehouse.table("numbers").append(spark.range(1), batch)
    assert warehouse["numbers"].count() == 3


def test_compaction_preserves_rows_batches_and_properties(spark, warehouse):
    table = warehouse.table("numbers")
    df = spark.range(4).withColumn("odd", F.col("id") % 2)
    for batch_id in range(3):
        table.append(df, Batch("a", batch_id), "odd", {"note": batch_id})
    rows_before = to_multiset(table.read())
    table.compact()
    assert len(table.folders()) == 2 and to_multiset(table.read()) == rows_before
    assert table.holds(Batch("a", 2)) and table.properties() == {"note": 2}


def test_published_file_is_not_overwritten(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "first"


def test_cleanup_deletes_only_files_written_by_current_run(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with stopped_before("numbers", version=2):
        table.replace(spark.range(9))
    unowned_dir = Path(table.path, "_write=v1-from-someone-else")
    unowned_dir.mkdir()
    table.replace(spark.range(2))
    assert set(Path(table.path).glob("_write=*")) == {
        unowned_dir,
        Path(table.path, *table.folders()),
    }
    assert not files.remove_if_owned(spark, table.path)
    assert table.read().count() == spark.read.parquet(table.path).count() == 2


def test_direct_reads_reflect_changes_to_data_written_by_another_process(
    spark, warehouse
):
    command = [sys.executable, "-c", EARLIER_PROCESS_SCRIPT, warehouse.folder]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    unmanaged_file = Path(warehouse.path("thinned"), "_notes.txt")
    unmanaged_file.write_text("not the library's")

    export_text(spark.range(0), warehouse.path("export"))
    RangeLayout(warehouse.table("refragmented")).refragment(12)
    RangeLayout(warehouse.table("thinned")).delete(spark.range(3).toDF("userid"))

    assert spark.read.text(warehouse.path("export")).count() == 0
    for name, expected_count in (("refragmented", 20), ("thinned", 17)):
        parquet_df = spark.read.parquet(warehouse.path(name)).select(
            warehouse[name].columns
        )
        assert (
            to_multiset(parquet_df) == to_multiset(warehouse[name])
            and parquet_df.count() == expected_count
        )
        (unused_dir,) = warehouse.table(name).unused_folders()
        assert any(Path(unused_dir).rglob("*.parquet"))
    assert unmanaged_file.read_text() == "not the library's"


def test_metadata_stays_bounded_over_many_batches(spark, warehouse):
    table = warehouse.table("numbers")
    for batch_id in range(34):
        table.append(spark.range(1, numPartitions=1), Batch("stream", batch_id))
    assert table.read().count() == 34 and len(table.folders()) == 4
    assert len(list(Path(table.path, "_manifests").glob("*.json"))) == 2


def test_scratch_scope_cleans_up_only_data_saved_in_scope(spark):
    outer_df = saved(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: saved(spark.range(1))])
        assert (
            get_shared_folder(spark).removeprefix("file:") in scoped_df.inputFiles()[0]
        )
    assert not files.exists(spark, scoped_df.inputFiles()[0])
    assert outer_df.count() == 1


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_export_overwrites_previous_output_even_when_empty(spark, tmp_path):
    df = literal_frame(
        spark, [("a", None, 4.0), ("b", 7, 0.0005)], "s string, i int, r double"
    )
    export_dir = export_text(df, str(tmp_path))
    exported_text = "".join(
        part_file.read_text() for part_file in Path(export_dir).glob("part-*")
    )
    assert sorted(exported_text.splitlines()) == ["a,,4.0", "b,7,0.0005"]
    export_text(df.limit(0), str(tmp_path))
    assert read_export(spark, str(tmp_path)).count() == 0
    assert not Path(export_dir).exists()


def test_line_ids_preserve_input_order_across_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(600)]
    (tmp_path / "a.dat").write_text("\n".join(lines[:100]))
    (tmp_path / "b.dat").write_text("\n".join(lines[100:]) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    ordered_df = read_ordered_lines(session, str(tmp_path)).sort("line_id")
    assert [row.line for row in ordered_df.collect()] == lines


def test_merge_rewrites_only_affected_buckets_and_keeps_keys_unique(
    spark, warehouse, tiny_buckets
):
    keyed_table = KeyedTable(warehouse.table("sums"), ["key"], make_sum_combiner("key"))
    keyed_table.merge(ones(spark, 20_000), Batch("s", 0))
    initial_dirs = set(keyed_table.table.folders())
    for batch_id in (1, 2, 2):
        keyed_table.merge(ones(spark, 2), Batch("s", batch_id))
    assert len(initial_dirs) >= 8 and len(
        initial_dirs - set(keyed_table.table.folders())
    ) in (1, 2)
    for _ in range(2):
        for df in (
            keyed_table.read(),
            warehouse["sums"],
            spark.read.parquet(keyed_table.table.path),
        ):
            assert to_multiset(df.select("n")) == {(1,): 19_998, (3,): 2}
        keyed_table.table.compact()

    keyed_table.merge(ones(spark, 80_000), Batch("s", 3))
    keyed_table.merge(ones(spark, 1), Batch("s", 4))
    assert len(keyed_table.table.folders()) > 2 * len(initial_dirs)
    assert to_multiset(warehouse["sums"].select("n")) == {
        (1,): 60_000,
        (2,): 19_998,
        (4,): 1,
        (5,): 1,
    }


def test_repeated_lookups_read_only_matching_buckets(spark, tiny_buckets):
    lookup = RepeatedLookup(ones(spark, 20_000), "key")
    keys_df = ones(spark, 1)
    assert lookup.near(keys_df).count() == 20_000
    assert (
        lookup.near(keys_df).count() < 4_000
        and lookup.near(keys_df).join(keys_df, "key").count() == 1
    )


def test_keyed_table_keeps_latest_row_per_key(spark, warehouse):
    keyed_table = KeyedTable(
        warehouse.table("latest"), ["key"], newest(["key"], ["time"])
    )
    for rows in ([(1, 5, "new"), (2, 1, "old")], [(1, 4, "late"), (2, 2, "new")]):
        keyed_table.merge(literal_frame(spark, rows, "key int, time int, value string"))
    assert column(keyed_table.read(), "value") == ["new", "new"]
