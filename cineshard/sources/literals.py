"""Small DataFrames of metadata or parameters, built without a Python worker."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with ``schema``. The optimizer prunes it from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(1).select(*null_cols).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, backed by a local relation."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return empty_frame(spark, struct_type)
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )
