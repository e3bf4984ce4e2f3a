"""Loads rating file lines into an unconstrained ``(userid, movieid, rating)`` table.

Each valid line becomes one row, with no rounding, deduplication or validation against the data model.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.errors import raise_on_violations
from cineshard.operators.skew import find_hot_keys, salted_join
from cineshard.session import run_concurrently
from cineshard.sources.arrivals import with_insert_order, with_load_order
from cineshard.sources.rating_files import (
    bad_lines,
    parse_valid_ratings,
    is_valid_line,
    parse_line_fields,
    scan_ordered_lines,
)
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the table that stores invalid lines from loads into ``table_name``."""
    return f"{table_name}_bad_lines"


def load_rating_files(
    path: str, warehouse: Warehouse, table_name: str, strict: bool = False
) -> DataFrame:
    """Overwrite the table with the ratings in the text files at ``path``, in order, and return it."""
    return load_lines(
        scan_ordered_lines(warehouse.spark, path),
        warehouse,
        table_name,
        strict,
        ordered=True,
    )


def load_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    strict: bool = False,
    batch: Batch | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Overwrite the table with the valid lines and its quarantine table with the invalid ones.

    In strict mode, an invalid line raises ``RejectedInputError`` and leaves the table unchanged.
    If ``ordered``, ``line_id`` is used only to store the read order with the table.
    """
    valid_df, invalid_df = parse_valid_ratings(lines), bad_lines(lines)
    if ordered:
        valid_df, invalid_df = with_load_order(
            parse_valid_ratings(lines, "line_id"), "line_id"
        ), invalid_df.drop("line_id")
    if strict:
        raise_on_violations(invalid_df, "rating files hold bad lines")
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(table_name).replace(valid_df, batch),
            lambda: warehouse.table(quarantine_table_name(table_name)).replace(
                invalid_df, batch
            ),
        ],
    )
    return warehouse[table_name]


def append_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    strict: bool = False,
    batch: Batch | None = None,
) -> DataFrame:
    """Append valid lines to the table, quarantine invalid ones, and return the table.

    New rows follow all existing rows in ``line_id`` order. In strict mode, an invalid line
    raises ``RejectedInputError`` before any write. Retrying the same ``batch`` is idempotent.
    """
    target = warehouse.table(table_name)
    quarantine = warehouse.table(quarantine_table_name(table_name))
    target.require_appendable()
    valid_df = with_insert_order(
        parse_valid_ratings(lines, "line_id"), "line_id", target
    )
    invalid_df = bad_lines(lines).drop("line_id")
    if strict:
        raise_on_violations(invalid_df, "rating files hold bad lines")
    writes = [
        lambda: target.append(valid_df, batch),
        lambda: quarantine.append(invalid_df, batch),
    ]
    run_concurrently(warehouse.spark, writes)
    return warehouse[table_name]


def append_valid_files(
    lines: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Append files that are fully valid and not yet loaded, and return a report on all input files.

    ``lines`` has the columns ``line_id``, ``file_name`` and ``line``. Previously loaded files are
    reported with the statistics from their original load.

    Reports are written to ``<table_name>_files`` under a load id, then the rows are appended as one
    batch with the same id. A report only takes effect once its batch is committed to the table, so
    a failure between the two writes cannot lose or duplicate a file.
    """
    target = warehouse.table(table_name)
    load_log = warehouse.table(f"{table_name}_files")
    hot_keys = find_hot_keys(lines, "file_name")
    previous_report = None
    if target.exists() and load_log.exists():
        is_loaded = F.col("load_id").isin(target.batch_names()) & (
            F.col("bad_lines") == 0
        )
        input_files = lines.select("file_name").distinct()
        previous_report = (
            load_log.read()
            .filter(is_loaded)
            .join(input_files, "file_name", "left_semi")
        )
        lines = salted_join(
            lines, previous_report.select("file_name"), hot_keys, "left_anti"
        )

    file_stats = _aggregate_file_stats(lines)
    rejected_files = file_stats.filter(F.col("bad_lines") > 0).select(
        "file_name", "first_bad_id"
    )
    first_invalid_lines = (
        salted_join(lines.select("file_name", "line_id"), rejected_files, hot_keys)
        .filter(F.col("line_id") <= F.col("first_bad_id"))
        .groupBy("file_name")
        .agg(F.count("*").alias("first_bad_line"))
    )
    batch = Batch(f"load-{uuid.uuid4().hex}")
    is_valid_file = F.col("bad_lines") == 0
    load_log.append(
        file_stats.join(first_invalid_lines, "file_name", "left").select(
            F.lit(batch.name).alias("load_id"),
            "file_name",
            "line_count",
            "bad_lines",
            "first_bad_line",
            F.when(is_valid_file, F.col("line_count"))
            .otherwise(0)
            .alias("loaded_rows"),
            F.when(is_valid_file, F.col("rating_sum")).alias("rating_sum"),
        )
    )

    report = load_log.read(load_log.folders()[-1:])
    accepted_lines = salted_join(
        lines, report.filter(is_valid_file).select("file_name"), hot_keys, "left_semi"
    )
    ratings = accepted_lines.select(
        "line_id", *(c.alias(name) for name, c in parse_line_fields().items())
    )
    target.append(with_insert_order(ratings, "line_id", target), batch)
    return (
        report if previous_report is None else report.unionByName(previous_report)
    ).drop("load_id")


def reconcile_ratings(lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the user-movie pairs that differ between rating files and a ratings table.

    The file rating is taken from the last valid line for each pair. ``status`` is ``files_only``,
    ``table_only`` or ``differs``.
    """
    join_keys = ["userid", "movieid"]
    file_ratings = (
        parse_valid_ratings(lines, "line_id")
        .groupBy(*join_keys)
        .agg(F.max_by("rating", "line_id").alias("file_rating"))
    )
    stored_ratings = ratings.select(*join_keys, F.col("rating").alias("stored_rating"))
    status = (
        F.when(F.isnull("stored_rating"), "files_only")
        .when(F.isnull("file_rating"), "table_only")
        .when(F.col("file_rating") != F.col("stored_rating").cast("double"), "differs")
    )
    return (
        file_ratings.join(stored_ratings, join_keys, "full")
        .select(*join_keys, status.alias("status"), "file_rating", "stored_rating")
        .filter(F.col("status").isNotNull())
    )


def _aggregate_file_stats(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("bad", ~is_valid_line())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("bad").alias("bad_lines"),
            F.min(F.when(F.col("bad"), F.col("line_id"))).alias("first_bad_id"),
            F.sum(parse_line_fields()["rating"]).alias("rating_sum"),
        )
    )
