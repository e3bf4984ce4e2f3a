"""Tables hash-bucketed by key, so that a batch reads and writes only the affected buckets."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.operators.ranking import top_per_group
from cineshard.sources.scratch import saved, new_scratch_folder, scratch_scope
from cineshard.sources.tables import BUCKET, Batch, Table

CombineFn = Callable[[DataFrame], DataFrame]

# Session config key: a table is rebucketed once its average bucket size exceeds this many bytes.
BUCKET_BYTES_SETTING = "spark.cineshard.bucketBytes"
_DEFAULT_BUCKET_BYTES = 64 << 20
# Multiplier on the bucket size limit for appends, so that compaction can skip most folders.
_APPEND_HEADROOM = 16


def make_sum_combiner(*key: str) -> CombineFn:
    """Return a combiner that groups by ``key`` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in key)
        )

    return combine


def newest(key: Sequence[str], order_by: Sequence[str]) -> CombineFn:
    """Return a combiner that deduplicates on ``key``, keeping the row with the highest ``order_by``."""
    return lambda df: top_per_group(
        df, key, [*map(F.desc, order_by)], 1, "_place"
    ).drop("_place")


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned into buckets by a hash of the ``bucket_by`` columns."""

    table: Table
    bucket_by: Sequence[str]

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, without combining rows."""
        self.table.replace(self._placed(df, 1), batch, BUCKET, {"buckets": 1})
        self._split_if_crowded()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` as new data folders. An already committed batch is skipped."""
        if self.table.exists() and "buckets" not in self.table.properties():
            self.replace(self.read().unionByName(df), batch)
            return
        num_buckets = self._buckets() if self.table.exists() else 1
        self.table.append(
            self._placed(df, num_buckets), batch, BUCKET, {"buckets": num_buckets}
        )
        self._split_if_crowded(_APPEND_HEADROOM)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read only the buckets that ``keys`` hash to, without listing files in the others."""
        return self.table.read(self.folders_of(keys))

    def folders_of(self, keys: DataFrame) -> list[str]:
        """Return the data folders of the buckets that ``keys`` hash to."""
        num_buckets = self._buckets()
        if num_buckets == 1:
            return self.table.folders()
        affected_buckets = keys.select(self._bucket(num_buckets)).distinct().collect()
        return self.table.partition_folders(row[0] for row in affected_buckets)

    def _buckets(self) -> int:
        return self.table.properties().get("buckets", 1)

    def _bucket(self, num_buckets: int) -> Column:
        """Return the bucket id expression. Keys are hashed as strings so integer width is irrelevant."""
        key_cols = (F.col(name).cast("string") for name in self.bucket_by)
        return F.pmod(F.hash(*key_cols), F.lit(num_buckets))

    def _placed(self, df: DataFrame, num_buckets: int) -> DataFrame:
        if num_buckets == 1:
            return df.withColumn(BUCKET, F.lit(0))
        return df.withColumn(BUCKET, self._bucket(num_buckets)).hint(
            "rebalance", BUCKET
        )

    def _split_if_crowded(self, headroom_factor: int = 1) -> None:
        """Rebucket the table if its buckets exceed the size limit, at least doubling their number.

        Buckets are similar in size, so the most recently written ones are a sufficient sample.
        """
        configured_bytes = self.table.spark.conf.get(
            BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES)
        )
        max_bytes = headroom_factor * int(configured_bytes)
        recent_buckets = {
            folder.rpartition("=")[2] for folder in self.table.folders()[-8:]
        }
        if all(
            self._bytes_in(self.table.partition_folders([bucket])) <= max_bytes
            for bucket in recent_buckets
        ):
            return
        required_buckets = math.ceil(self._bytes_in(self.table.folders()) / max_bytes)
        if required_buckets > self._buckets():
            rebucketed_df = self._placed(self.read(), 2 * required_buckets)
            self.table.rewrite(
                rebucketed_df,
                self.table.folders(),
                properties={"buckets": 2 * required_buckets},
            )

    def _bytes_in(self, folders: Sequence[str]) -> int:
        return sum(self.table.folder_sizes(folders).values())


@dataclass(frozen=True)
class KeyedTable(BucketedTable):
    """A copy-on-write table in which every reader sees one row per key after a merge, at any size.

    ``combine`` reduces rows to one per key and must be associative and commutative.
    ``bucket_by`` is the key or a subset of its columns. Only ``merge`` combines its input rows.
    """

    combine: CombineFn

    def merge(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically upsert ``df`` using ``combine``. An already committed batch is skipped."""
        if not self.table.exists():
            self.replace(self.combine(df), batch)
        elif "buckets" not in self.table.properties():
            self.replace(self.combine(self.read().unionByName(df)), batch)
        elif not self.table.holds(batch):
            with scratch_scope(self.table.spark):
                df = saved(self.combine(df))
                affected_folders = self.folders_of(df)
                merged_df = self.combine(
                    self.table.read(affected_folders).unionByName(df)
                )
                self.table.rewrite(
                    self._placed(merged_df, self._buckets()), affected_folders, batch
                )
            self._split_if_crowded()


class RepeatedLookup:
    """A large static lookup table that a stream queries by key in each micro-batch.

    The first lookup is a full scan, which is optimal for a single-batch run. The second writes a
    bucketed copy to scratch space; it and all later lookups read only the matching buckets.
    """

    def __init__(self, df: DataFrame, *key: str):
        table = Table(df.sparkSession, new_scratch_folder(df.sparkSession))
        self.rows = df
        self.copy = BucketedTable(table, key)
        self.used = False

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``keys``."""
        if not self.used:
            self.used = True
            return self.rows
        if not self.copy.table.exists():
            self.copy.replace(self.rows)
        return self.copy.read_near(keys)
