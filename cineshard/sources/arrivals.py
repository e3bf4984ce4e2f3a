"""Persist row arrival order in a base table so that it can be partitioned and audited later.

Rows are ordered first by their write batch, which the table records on each row, and then by their
position within that batch. Neither requires a shuffle or a scan of the existing rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cineshard.functions.places import pending_arrival, encode_row_position
from cineshard.sources.tables import ARRIVAL_ORDER, Table


def with_load_order(df: DataFrame, order: str) -> DataFrame:
    """Replace the ``order`` column of incoming rows with the hidden arrival order column.

    ``order`` names a column of integers or of position structs from ``encode_row_position``.
    """
    is_position_struct = isinstance(df.schema[order].dataType, StructType)
    row_position = (
        F.col(order) if is_position_struct else encode_row_position(F.col(order))
    )
    return df.withColumn(ARRIVAL_ORDER, pending_arrival(row_position)).drop(order)


def with_insert_order(df: DataFrame, order: str, base_table: Table) -> DataFrame:
    """Apply ``with_load_order`` to rows being appended to ``base_table``.

    If the table already exists without an arrival order column, only drop ``order``.
    """
    return (
        df.drop(order)
        if base_table.exists() and not has_arrival_order(base_table)
        else with_load_order(df, order)
    )


def has_arrival_order(table: Table) -> bool:
    return table.exists() and ARRIVAL_ORDER in table.schema().names
