"""Audits the stored tables, since external writers may have bypassed validation."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.integrity.staging import has_missing_value, filter_by_tables
from cineshard.model import (
    CHILD_TABLES,
    COLUMN_TYPES,
    ID_COLUMNS,
    MAX_RATING,
    MAX_TEXT_LENGTH,
    MIN_RATING,
    MODEL_TABLES,
    PARENT_TABLE_BY_KEY,
)
from cineshard.sources.datasets import TableProvider


def union_model_tables(model: TableProvider) -> DataFrame:
    """Union all seven tables, adding ``table_name`` and filling missing columns with null."""
    tables = (
        model[spec.name].select(F.lit(spec.name).alias("table_name"), *spec.columns)
        for spec in MODEL_TABLES
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def parent_ids(model: TableProvider) -> DataFrame:
    """Return ``(column_name, id)`` for every stored user, movie, tag and genre."""
    ids = (
        model[table].select(
            F.lit(column).alias("column_name"), F.col(column).alias("id")
        )
        for column, table in PARENT_TABLE_BY_KEY.items()
    )
    return reduce(DataFrame.union, ids)


def unpivot_ids(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot the non-null ids into rows of ``(*keep_cols, column_name, id)``."""
    ids = df.unpivot(list(keep_cols), list(ID_COLUMNS), "column_name", "id")
    return ids.filter(F.col("id").isNotNull())


def violation_counts(model: TableProvider) -> DataFrame:
    """Count violations of each constraint per non-empty table. Valid data has zero violations.

    ``repeated_rows`` counts the duplicates after the first row of each key. ``orphan_ids`` counts
    every occurrence of a foreign key with no parent row.
    """
    all_rows = union_model_tables(model)
    text = F.coalesce(
        *(name for name, data_type in COLUMN_TYPES.items() if data_type == "string")
    )
    row_checks = {
        "row_count": F.lit(True),
        "null_rows": has_missing_value(COLUMN_TYPES),
        "too_long_rows": F.length(text) > MAX_TEXT_LENGTH,
        "off_scale_rows": ~F.col("rating").between(MIN_RATING, MAX_RATING),
    }
    table_counts = (
        all_rows.groupBy("table_name", *ID_COLUMNS)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in row_checks.items()
            )
        )
        .withColumn("repeated_rows", F.col("row_count") - 1)
        .groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in (*row_checks, "repeated_rows")))
    )
    orphan_counts = (
        unpivot_ids(filter_by_tables(all_rows, CHILD_TABLES), "table_name")
        .groupBy("table_name", "column_name", "id")
        .count()
        .join(parent_ids(model), ["column_name", "id"], "left_anti")
        .groupBy("table_name")
        .agg(F.sum("count").alias("orphan_ids"))
    )
    return table_counts.join(orphan_counts, "table_name", "left").fillna(
        0, "orphan_ids"
    )
