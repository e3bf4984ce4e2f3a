"""Headerless CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.functions.columns import named
from cineshard.functions.numbers import plain_decimal
from cineshard.sources.tables import Table


def export_text(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as CSV under ``path``, overwriting any earlier export even if ``rows`` is empty.

    Nulls become empty fields, and doubles have at least one decimal place and no exponent. Each
    task writes its own file. Returns the folder containing the text files.
    """
    fields = [
        (plain_decimal(named(name)) if dtype == "double" else named(name)).alias(name)
        for name, dtype in rows.dtypes
    ]
    table = Table(rows.sparkSession, path, "text")
    table.replace(rows.select(F.to_csv(F.struct(*fields)).alias("line")))
    return f"{table.path}/{table.folders()[0]}"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export under ``path`` into a single ``line`` column."""
    return Table(spark, path, "text").read()
