from unittest import mock

import pytest

from cineshard.cli import main
from cineshard.errors import TableNotFoundError
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.model import MODEL_TABLES
from cineshard.plans.queries import build_report_tables, load_movie_model
from cineshard.plans.report_tables import MEASURE_COLUMNS
from cineshard.sources.exports import export_text
from cineshard.sources.tables import Table
from cineshard.sources.views import publish_tables
from cineshard.sources.warehouse import Warehouse
from tests.helpers import as_another_process, to_multiset, column, stopped_before


@pytest.fixture
def reader(spark, warehouse):
    """Open the same warehouse in a new Spark session."""
    return Warehouse(spark.newSession(), warehouse.folder)


def test_view_returns_latest_committed_rows_without_republishing(
    spark, warehouse, reader
):
    def read_view_ids():
        return column(reader.spark.sql("SELECT * FROM numbers"), "id")

    warehouse.store("numbers", spark.range(2))
    publish_tables(reader)
    assert read_view_ids() == [0, 1]
    with stopped_before("numbers", version=2):
        warehouse.store("numbers", spark.range(5, 7), "replace")
    assert read_view_ids() == [0, 1]
    with as_another_process():
        warehouse.store("numbers", spark.range(7, 9), "replace")
    assert (
        read_view_ids()
        == column(spark.read.parquet(warehouse.path("numbers")), "id")
        == [7, 8]
    )
    with mock.patch.object(Table, "_clear"):
        warehouse.store("numbers", spark.range(0), "replace")
    assert read_view_ids() == []


def test_model_and_report_tables_can_be_published_from_new_session(
    spark, odd_dir, warehouse, reader
):
    load_movie_model(spark, odd_dir, warehouse.folder)
    build_report_tables(spark, odd_dir, warehouse.folder)
    table_names = {*MEASURE_COLUMNS, *(spec.name for spec in MODEL_TABLES)}
    assert table_names <= set(publish_tables(reader))
    for name in table_names:
        assert reader.spark.table(name).dtypes == warehouse[name].dtypes
        assert to_multiset(reader.spark.table(name)) == to_multiset(warehouse[name])


def test_layouts_are_published_but_not_exports_or_missing_tables(
    spark, warehouse, reader
):
    df = spark.range(7).toDF("odd.`name")
    layout = RoundRobinLayout.empty(df.schema, warehouse.table("dealt"))
    export_text(spark.range(2), warehouse.path("export"))
    assert (
        publish_tables(reader) == ["dealt"] and reader.spark.table("dealt").count() == 0
    )
    layout.insert(df, df.columns)
    with pytest.raises(Exception, match="publish it again"):
        reader.spark.table("dealt").collect()
    publish_tables(reader)
    layout.refragment(2)
    assert to_multiset(reader.spark.table("dealt")) == to_multiset(layout.read())
    with pytest.raises(TableNotFoundError):
        publish_tables(reader, ["missing"])


def test_cli_publishes_to_database_and_runs_sql(
    spark, warehouse, reader, tmp_path, capsys
):
    warehouse.store("counted", spark.range(5))
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/database'")
    main(["publish", warehouse.folder, "published"])
    warehouse.store("counted", spark.range(300), "replace")
    assert reader.spark.table("published.counted").count() == 300
    main(["sql", warehouse.folder, "SELECT sum(id) FROM counted"])
    assert "44850" in capsys.readouterr().out
