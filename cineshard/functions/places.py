"""Sortable row positions with a common schema, so rows from any source can share a table."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_row_position(
    row_index: Column, block: Column | int = 0, file: Column | str = ""
) -> Column:
    """Return a struct that sorts by ``file``, then ``block``, then ``row_index``."""
    return F.struct(
        F.lit(file).alias("file"),
        F.lit(block).cast("bigint").alias("block"),
        row_index.cast("bigint").alias("row"),
    )


def pending_arrival(position: Column) -> Column:
    """Return an arrival-order struct with the row's position and an unassigned write number."""
    return F.struct(F.lit(None).cast("bigint").alias("write"), position.alias("place"))


def with_write_number(arrival_order: Column, write_number: int) -> Column:
    """Assign ``write_number`` to new rows. Rewritten rows keep their original write number."""
    return arrival_order.withField(
        "write", F.coalesce(arrival_order["write"], F.lit(write_number))
    )
