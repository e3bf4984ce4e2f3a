"""Exposes stored tables as SQL views.

Each view reads the table's files and filters to the folders listed in the latest manifest. Spark
resolves the view definition again for each query. The view therefore reflects later commits from
any process without a refresh, and never shows rows from replaced, in-progress or failed writes.
"""

from collections.abc import Iterable

from cineshard.functions.columns import quote_identifier
from cineshard.sources import files
from cineshard.sources.tables import MANIFESTS, Table
from cineshard.sources.warehouse import Warehouse


def publish_tables(
    warehouse: Warehouse,
    names: Iterable[str] | None = None,
    database: str | None = None,
) -> list[str]:
    """Create views for the named tables (all but text exports by default) and return their names.

    No rows are read or written. The views are session-scoped unless ``database`` names an existing
    catalog database to persist them in. Republish a table when its columns change. The view of a
    partitioned table fails once the table gains its first rows or becomes empty, until republished.
    """
    if names is None:
        names = [
            name
            for name in warehouse.names()
            if not _is_text_export(warehouse.table(name))
        ]
    definitions = {name: _build_view_sql(warehouse.table(name)) for name in names}
    view_prefix = (
        "TEMPORARY VIEW " if database is None else f"VIEW {quote_identifier(database)}."
    )
    for name, definition in definitions.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE {view_prefix}{quote_identifier(name)} AS {definition}"
        )
    return list(definitions)


def _build_view_sql(table: Table) -> str:
    """Build a SQL query equivalent to calling ``table.read()`` at query time."""
    columns = table.read().dtypes
    path = files.qualify_path(table.spark, table.path)
    active_folders_sql = f"""
        SELECT max_by(manifest.folders, manifest.version) AS folders
        FROM (
          SELECT from_json(value, 'version bigint, folders array<string>') AS manifest
          FROM text.{quote_identifier(f"{path}/{MANIFESTS}/*.json")}
        )"""
    if not table.folders():
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {quote_identifier(name)}"
            for name, dtype in columns
        )
        assert_empty_sql = (
            "assert_true(size(folders) = 0, 'the table has rows now; publish it again')"
        )
        return f"SELECT {null_columns} FROM ({active_folders_sql}) WHERE CAST({assert_empty_sql} AS BOOLEAN)"

    partition_cols = table.folder_columns()
    # Cast partition columns because Spark infers their types from folder names.
    select_list = ", ".join(
        (
            f"CAST({quote_identifier(name)} AS {dtype}) AS {quote_identifier(name)}"
            if name in partition_cols
            else quote_identifier(name)
        )
        for name, dtype in columns
    )
    folder_expr = " || '/' || ".join(
        f"'{name}=' || {quote_identifier(name)}" for name in partition_cols
    )
    return f"SELECT {select_list} FROM parquet.{quote_identifier(path)} WHERE array_contains(({active_folders_sql}), {folder_expr})"


def _is_text_export(table: Table) -> bool:
    folders = (f"{table.path}/{name}" for name in table.folders()[:1])
    return any(
        files.list_matching_names(table.spark, folder, "*.txt*", last=1)
        for folder in folders
    )
