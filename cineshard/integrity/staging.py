"""Casts staged string columns to the data model's types.

A staged row has a ``row_id``, a ``table_name`` and one string column for every model column. Only
the columns of its target table are used. All seven tables are processed in one scan.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.errors import raise_on_violations
from cineshard.model import (
    COLUMN_TYPES,
    MAX_TEXT_LENGTH,
    MODEL_TABLES,
    RATING_TYPE,
    TableSpec,
)
from cineshard.sources.warehouse import Warehouse

CONFORMED_TABLE = "conformed_rows"
INVALID_VALUES_TABLE = "misfit_values"
_INVALID = "unfit"

# Accepted numeric formats by data type. Spark's own casts are more lenient.
_NUMBER_PATTERNS = {
    "bigint": r"\A *[+-]?\d+ *\z",
    RATING_TYPE: r"\A *[+-]?\d+(\.\d+)? *\z",
}


def has_known_table() -> Column:
    return F.coalesce(_is_table_in(MODEL_TABLES), F.lit(False))


def uses(column: str) -> Column:
    """Check whether the row's target table has this column."""
    return _is_table_in(spec for spec in MODEL_TABLES if column in spec.columns)


def has_missing_value(columns: Iterable[str]) -> Column:
    """Check whether any of ``columns`` that belongs to the row's target table is null."""
    return reduce(operator.or_, (uses(column) & F.isnull(column) for column in columns))


def filter_by_tables(df: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Return the rows that target one of the given tables."""
    return df.filter(_is_table_in(specs))


def raw(column: str) -> str:
    """Return the name of the column in which ``with_types`` preserves the raw string."""
    return f"raw_{column}"


def with_types(staged: DataFrame) -> DataFrame:
    """Cast every model column to its declared type, keeping the original string under ``raw``.

    Ratings are rounded half away from zero. Invalid values become null. Columns that are not in
    the row's target table are null in both their raw and typed forms.
    """
    raw_cols = [
        F.when(uses(name), F.col(name)).alias(raw(name)) for name in COLUMN_TYPES
    ]
    return staged.select("row_id", "table_name", *raw_cols).selectExpr(
        "*", *map(_cast_sql, COLUMN_TYPES)
    )


def has_cast_failure() -> Column:
    """Check whether a row from ``with_types`` has a value that failed to cast."""
    return F.expr(" OR ".join(map(_cast_failed_sql, COLUMN_TYPES)))


def misfit_values(typed: DataFrame) -> DataFrame:
    """Return one row per invalid value: ``not_a_number``, ``overflow`` or ``too_long``."""
    stack_args = ", ".join(
        f"'{name}', {raw(name)}, {_failure_reason_sql(name)}" for name in COLUMN_TYPES
    )
    unpivot_sql = (
        f"stack({len(COLUMN_TYPES)}, {stack_args}) AS (column_name, raw_value, problem)"
    )
    return (
        typed.filter(has_cast_failure())
        .selectExpr("row_id", "table_name", unpivot_sql)
        .filter(F.col("problem").isNotNull())
        .select("row_id", "column_name", "table_name", "raw_value", "problem")
    )


def conform_staged_rows(
    staged: DataFrame, output: Warehouse, strict: bool = False
) -> dict[str, DataFrame]:
    """Write the invalid values and the valid typed rows, and return the valid rows by table.

    The strings are parsed once, into a table with one partition per model table and one for invalid
    rows. In strict mode an invalid value raises ``RejectedInputError`` before any write.
    """
    typed = with_types(filter_by_tables(staged, MODEL_TABLES))
    if strict:
        raise_on_violations(
            misfit_values(typed), "staged values do not fit their types"
        )
    partition = F.when(has_cast_failure(), _INVALID).otherwise(F.col("table_name"))
    routed = typed.withColumn("goes_to", partition)
    is_invalid = F.col("goes_to") == _INVALID
    raw_cols = {
        name: F.when(is_invalid, F.col(name)) for name in map(raw, COLUMN_TYPES)
    }
    conformed = output.table(CONFORMED_TABLE)
    conformed.replace(routed.withColumns(raw_cols), partition_by="goes_to")
    output.table(INVALID_VALUES_TABLE).replace(
        misfit_values(conformed.read_partitions([_INVALID]))
    )
    return {
        spec.name: conformed.read_partitions([spec.name]).select(
            "row_id", *spec.columns
        )
        for spec in MODEL_TABLES
    }


def _is_table_in(specs: Iterable[TableSpec]) -> Column:
    table_names = ", ".join(f"'{spec.name}'" for spec in specs)
    return F.expr(f"table_name IN ({table_names})")


def _cast_sql(column: str) -> str:
    raw_col = raw(column)
    data_type = COLUMN_TYPES[column]
    if data_type == "string":
        return (
            f"if(length({raw_col}) <= {MAX_TEXT_LENGTH}, {raw_col}, NULL) AS {column}"
        )
    return f"if({_is_number_sql(column)}, try_cast({raw_col} AS {data_type}), NULL) AS {column}"


def _is_number_sql(column: str) -> str:
    return f"{raw(column)} RLIKE r'{_NUMBER_PATTERNS[COLUMN_TYPES[column]]}'"


def _cast_failed_sql(column: str) -> str:
    return f"({raw(column)} IS NOT NULL AND {column} IS NULL)"


def _failure_reason_sql(column: str) -> str:
    is_string = COLUMN_TYPES[column] == "string"
    reason = (
        "'too_long'"
        if is_string
        else f"if({_is_number_sql(column)}, 'overflow', 'not_a_number')"
    )
    return f"if({_cast_failed_sql(column)}, {reason}, NULL)"
