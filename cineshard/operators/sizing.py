"""Broadcast and partitioning decisions based on planner size estimates. None triggers a job."""

import math

from pyspark.sql import DataFrame, SparkSession

from cineshard.session import get_shuffle_partitions

# Compressed input bytes per task: smaller tasks are not worth the overhead, larger ones are split.
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_BYTES_PER_TASK = 16 << 20
_BYTES_PER_ROW = 16

# Session config: rows per task for steps that hold all of a task's rows in memory.
TASK_ROWS_SETTING = "spark.cineshard.taskRows"
_DEFAULT_TASK_ROWS = 500_000
# Arrow's columnar format is more compact, so a task can hold this many times more rows.
_ARROW_CAPACITY_FACTOR = 3


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    execution = df._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return execution.optimizedPlan().stats().sizeInBytes() <= threshold


def prune_lookup(lookup: DataFrame, df: DataFrame, *key_cols: str) -> DataFrame:
    """Filter ``lookup`` to the keys in ``df`` if they can be broadcast but ``lookup`` cannot.

    Spark cannot broadcast the left side of a left or anti join, so checking a small batch against
    a huge table would shuffle the entire table. Pruning it first requires only a scan.
    """
    keys = df.select(*key_cols)
    if fits_broadcast(lookup) or not fits_broadcast(keys):
        return lookup
    return lookup.join(keys.distinct(), list(key_cols), "left_semi")


def split_by_keys(
    table: DataFrame, df: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows to shuffle with ``df`` and rows that can skip the shuffle.

    If the keys in ``df`` are small enough to broadcast, all unmatched rows skip the shuffle.
    Otherwise the split would itself require a shuffle, so the second DataFrame is empty.
    """
    keys = df.select(*key_cols)
    if not fits_broadcast(keys):
        return table, table.limit(0)
    keys = keys.distinct()
    return table.join(keys, list(key_cols), "left_semi"), table.join(
        keys, list(key_cols), "left_anti"
    )


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count for a shuffle whose size in bytes understates its cost.

    Adaptive query execution coalesces partitions that are small in bytes. That would reduce
    parallelism for identical rows, which compress very well, and for rows that each expand into
    many. The count grows with the input size of ``df``: first until all cores are busy, then up
    to the session's number of shuffle partitions.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return _estimate_partitions_for_bytes(df.sparkSession, size_bytes)


def estimate_partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count like ``estimate_partitions``, but from a known row count."""
    return _estimate_partitions_for_bytes(spark, row_count * _BYTES_PER_ROW)


def estimate_partitions_for_memory(
    spark: SparkSession, row_count: int, in_arrow: bool = False
) -> int:
    """Estimate a partition count that keeps rows per task bounded as ``row_count`` grows.

    The result is not capped at the session's number of shuffle partitions. It is based on row
    count because narrow rows take many times their shuffle size in a hash table or sort buffer.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    max_useful_tasks = row_count * _BYTES_PER_ROW / _MIN_BYTES_PER_TASK
    partitions_by_cores = min(spark.sparkContext.defaultParallelism, max_useful_tasks)
    return math.ceil(
        max(
            partitions_by_cores,
            row_count / rows_per_task / (_ARROW_CAPACITY_FACTOR if in_arrow else 1),
            1,
        )
    )


def _estimate_partitions_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    partitions_by_cores = min(
        spark.sparkContext.defaultParallelism, size_bytes / _MIN_BYTES_PER_TASK
    )
    partitions_by_size = min(
        get_shuffle_partitions(spark), size_bytes / _MAX_BYTES_PER_TASK
    )
    return math.ceil(max(partitions_by_cores, partitions_by_size, 1))
