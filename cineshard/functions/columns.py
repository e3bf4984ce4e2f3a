"""Helpers for jobs that accept tables with arbitrary column names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column called ``name``, treating special characters literally."""
    return F.col(quote_identifier(name))


def stable_row_hash(df: DataFrame) -> Column:
    """Return a deterministic hash of the integer and string columns, for salting skewed keys.

    Doubles are excluded because their sums can differ in the last bit when a task is retried.
    That could send a row to a different partition, causing it to be lost or duplicated.
    """
    hash_columns = (
        f.name for f in df.schema if isinstance(f.dataType, (IntegralType, StringType))
    )
    return F.xxhash64(F.lit(0), *map(named, hash_columns))


def require_unused_names(columns: Iterable[str], new_names: Iterable[str]) -> None:
    """Raise if any of ``new_names`` is already in ``columns``, ignoring case as Spark does."""
    existing_names = {name.lower() for name in columns}
    conflicts = [name for name in new_names if name.lower() in existing_names]
    if conflicts:
        raise ValueError(f"the table already has columns named {conflicts}")


def unused_name(columns: Iterable[str], candidate: str) -> str:
    """Append underscores to ``candidate``, which must be lowercase, until it matches no column."""
    existing_names = {name.lower() for name in columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
