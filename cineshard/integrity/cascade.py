"""Cascading deletes of users, movies, tags and genres and every row that references them.

A delete request has the columns ``userid``, ``movieid``, ``tagid`` and ``genreid``. Each non-null
value identifies an entity to delete. Duplicate and unknown ids are harmless.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.model import (
    CHILD_TABLES,
    ID_COLUMNS,
    MODEL_TABLES,
    PARENT_TABLES,
    TableSpec,
)
from cineshard.operators.skew import HotKeys, find_join_hot_keys, salted_join
from cineshard.session import run_concurrently
from cineshard.sources.datasets import TableProvider
from cineshard.sources.tables import Batch, Table
from cineshard.sources.warehouse import Warehouse


def exclude_deleted_rows(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the rows that match no delete request on any id column. Nulls never match."""
    remaining_df = df
    for hot_keys, ids_df in _get_ids_to_delete(df, requests_df):
        remaining_df = salted_join(remaining_df, ids_df, hot_keys, "left_anti")
    return remaining_df.select(*df.columns)


def find_rows_to_delete(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each row that ``exclude_deleted_rows`` would remove, exactly once."""
    return _with_delete_flag(df, requests_df).filter("_doomed").drop("_doomed")


def count_rows_to_delete(model: TableProvider, requests_df: DataFrame) -> DataFrame:
    """Dry-run the requests, returning ``row_count`` and ``deleted_rows`` per non-empty table."""
    flagged_dfs = (
        _with_delete_flag(model[spec.name].select(*spec.key), requests_df).select(
            F.lit(spec.name), "_doomed"
        )
        for spec in MODEL_TABLES
    )
    return (
        reduce(DataFrame.union, flagged_dfs)
        .toDF("table_name", "doomed")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"), F.count_if("doomed").alias("deleted_rows")
        )
    )


def delete_from_table(
    table: Table,
    requests_df: DataFrame,
    batch: Batch | None = None,
    folders: Sequence[str] | None = None,
) -> None:
    """Apply delete requests to a stored table, rewriting only the folders with matching rows.

    Pass ``folders`` to limit the scan when the folders that may contain matches are known.
    """
    affected_folders = table.folders_holding(
        lambda df: find_rows_to_delete(df, requests_df), folders
    )
    if affected_folders:
        table.rewrite(
            exclude_deleted_rows(
                table.read(affected_folders, hidden=True), requests_df
            ),
            affected_folders,
            batch,
        )


def copy_model_with_deletes(
    model: TableProvider, requests_df: DataFrame, output: Warehouse
) -> None:
    """Write the seven model tables to ``output`` without the deleted rows."""

    def write_table(spec: TableSpec) -> None:
        output.table(spec.name).replace(
            exclude_deleted_rows(model[spec.name], requests_df)
        )

    _apply_children_first(output, write_table)


def delete_from_model(model: Warehouse, requests_df: DataFrame) -> None:
    """Apply delete requests to a stored model in place."""
    _apply_children_first(
        model, lambda spec: delete_from_table(model.table(spec.name), requests_df)
    )


def _apply_children_first(
    warehouse: Warehouse, operation: Callable[[TableSpec], None]
) -> None:
    """Run ``operation`` on child tables before parents, so an interruption leaves no orphan rows.

    Deletes are idempotent, so an interrupted job can be rerun to completion.
    """
    for specs in (CHILD_TABLES, PARENT_TABLES):
        run_concurrently(warehouse.spark, [partial(operation, spec) for spec in specs])


def _with_delete_flag(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    flagged_df, flag_columns = df, []
    for hot_keys, ids_df in _get_ids_to_delete(df, requests_df):
        flag_columns.append(f"_deleted_{hot_keys.columns[0]}")
        flagged_df = salted_join(
            flagged_df,
            ids_df.withColumn(flag_columns[-1], F.lit(True)),
            hot_keys,
            "left",
        )
    return flagged_df.select(
        *df.columns, F.coalesce(*flag_columns, F.lit(False)).alias("_doomed")
    )


def _get_ids_to_delete(
    df: DataFrame, requests_df: DataFrame
) -> Sequence[tuple[HotKeys, DataFrame]]:
    """Return the join's hot keys and the ids to delete for each id column in both DataFrames."""
    shared_columns = [
        name
        for name in ID_COLUMNS
        if name in df.columns and name in requests_df.columns
    ]
    ids_by_column = {
        name: requests_df.select(name).dropna().distinct() for name in shared_columns
    }
    return [
        (find_join_hot_keys(df, ids_df, name), ids_df)
        for name, ids_df in ids_by_column.items()
    ]
