"""DataFrame helpers for aliasing input columns, building row keys and staging intermediate results."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.llm.arrays import CHUNK_BYTES
from cineshard.session import default_settings
from cineshard.sources.scratch import saved

# Rows are keyed by id and text hash, so input ids may be duplicated or null.
ROW_KEY = ["id", "text_hash"]

_MAX_ID = 2**63 - 1
_COMPACT_SCRATCH_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES * 3 // 4),
}


class AliasedTable:
    """An input DataFrame whose columns are aliased to avoid name collisions with helper columns."""

    def __init__(self, df: DataFrame):
        self.names = df.columns
        self.columns = [f"carried_{index}" for index in range(len(self.names))]
        self.rows = df.toDF(*self.columns)

    def __getitem__(self, name: str) -> Column:
        return F.col(self.alias_of(name))

    def alias_of(self, name: str) -> str:
        """Return the alias of the first column called ``name``, ignoring case as a fallback."""
        for normalize in (str, str.lower):
            for original_name, alias in zip(self.names, self.columns):
                if normalize(original_name) == normalize(name):
                    return alias
        raise ValueError(f"there is no column {name!r} among {self.names}")

    def text(self) -> Column:
        """Return the ``text`` column as a string (empty for null), replacing malformed UTF-8."""
        return F.make_valid_utf8(F.coalesce(self["text"].cast("string"), F.lit("")))

    def text_bytes(self) -> Column:
        """Return the ``text`` column as binary (empty for null)."""
        return F.coalesce(self["text"].cast("binary"), F.lit(b""))

    def row_key(self) -> list[Column]:
        """Return the ``ROW_KEY`` columns, which are never null."""
        non_null_id = F.coalesce(self["doc_id"].cast("bigint"), F.lit(_MAX_ID))
        return [
            non_null_id.alias("id"),
            F.xxhash64(self.text_bytes()).alias("text_hash"),
        ]

    def restore(
        self, df: DataFrame, result_cols: Sequence[str] = (), **computed_cols: Column
    ) -> DataFrame:
        """Restore the names of the input columns still in ``df``; add result and computed columns."""
        new_cols = {name: F.col(name) for name in result_cols} | computed_cols
        pending = dict(new_cols)
        available = set(df.columns)
        columns = []
        for name, alias in zip(self.names, self.columns):
            if name.lower() in pending:
                columns.append(pending.pop(name.lower()).alias(name.lower()))
            elif name.lower() not in new_cols and alias in available:
                columns.append(F.col(alias).alias(name))
        return df.select(
            *columns, *(value.alias(name) for name, value in pending.items())
        )


def compact_scratch_storage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which scratch writes use zstd compression and clean up shuffle files."""
    return default_settings(spark, _COMPACT_SCRATCH_CONF)


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back."""
    with compact_scratch_storage(df.sparkSession):
        return saved(df)
