"""Readers for input tables stored in a single folder."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cineshard.model import COLUMN_TYPES, ID_COLUMNS, MODEL_TABLES
from cineshard.session import get_shuffle_partitions
from cineshard.sources.tables import Table

_SPLIT_BYTES = 128 << 20

SCHEMAS = {
    **{spec.name: spec.schema for spec in MODEL_TABLES},
    "rating_lines": "line_id bigint, file_name string, line string",
    "movierating": (
        "seq bigint, userid bigint, movieid bigint, rating double, "
        "rated_at timestamp_ltz, received_at timestamp_ltz"
    ),
    "boxoffice": "movieid bigint, market string, collection double",
    "staged_rows": ", ".join(
        [
            "row_id bigint",
            "table_name string",
            *(f"{name} string" for name in COLUMN_TYPES),
        ]
    ),
    "delete_requests": ", ".join(
        [
            "request_id bigint",
            *(f"{name} bigint" for name in ID_COLUMNS),
            "requested_at timestamp_ltz",
        ]
    ),
}


class TableProvider(Protocol):
    """An object that looks up tables by name, such as a ``Dataset``, a ``Warehouse`` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table at ``path``, falling back to plain Parquet if there is none."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


@dataclass(frozen=True)
class Dataset:
    """A folder of inputs, each ``<name>.parquet`` or a stored table ``<name>`` from an earlier job.

    Known tables are read with their declared schema.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        table = Table(self.spark, f"{self.folder}/{name}")
        if table.exists():
            return table.read()
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read a known table as a stream, passing ``options`` to Spark's file source.

        Without options, a backlog is read in micro-batches of one input split per shuffle partition.
        """
        default_options = {
            "maxBytesPerTrigger": get_shuffle_partitions(self.spark) * _SPLIT_BYTES
        }
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **(options or default_options)
        )
        # Use a glob pattern so that the path can be either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
