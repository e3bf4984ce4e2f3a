"""Shuffle rows uniformly at random into exact-size shards (Sanders, 1998; Gustedt, 2008).

1. Each input partition (a *sender*) permutes its rows.
2. A communication matrix gives the number of rows each sender transfers to each *receiver*. It is
   sampled from the hypergeometric distribution implied by a uniform permutation, so every receiver
   gets exactly its target size.
3. The rows are exchanged, and each receiver permutes its incoming rows.

A receiver covers a contiguous range of one shard's slots, so no task has to hold a whole shard. The
matrix is never materialized: a task derives its sender's row from the seed and per-sender counts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cineshard.llm.arrays import runs
from cineshard.llm.frames import AliasedTable, staged
from cineshard.operators.sizing import estimate_partitions

# monotonically_increasing_id stores the row index within a partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot``, consecutive from 0 within the shard.

    Shard sizes differ by at most one row, and all such assignments are equally likely. The result
    is deterministic for the same seed and input partitions. Column values are never inspected, so
    any schema works, nulls and long texts have no effect, and duplicate rows are assigned
    independently. With fewer rows than shards, the last shards are empty.
    """
    if num_shards < 1 or seed < 0:
        raise ValueError(
            "there must be at least one shard, and the seed must not be negative"
        )
    table = AliasedTable(df)
    permuted_df = staged(
        table.rows.withColumn(
            "draw", F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
        )
        .sortWithinPartitions("draw")
        .select(
            *table.columns,
            F.spark_partition_id().alias("sender"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("rank"),
        )
    )
    counts = dict(permuted_df.groupBy("sender").count().collect())
    sender_sizes = np.array(
        [counts.get(sender, 0) for sender in range(max(counts, default=0) + 1)]
    )
    total = int(sender_sizes.sum())
    receivers_per_shard = math.ceil(estimate_partitions(permuted_df) / num_shards)
    receiver_sizes = np.concatenate(
        [
            _balanced_sizes(size, receivers_per_shard)
            for size in _balanced_sizes(total, num_shards)
        ]
    )

    shard = F.floor(F.col("receiver") / receivers_per_shard)
    index_in_shard = F.col("receiver") % receivers_per_shard
    first_slot = F.when(
        shard < total % num_shards,
        _partition_offset(index_in_shard, total // num_shards + 1, receivers_per_shard),
    ).otherwise(
        _partition_offset(index_in_shard, total // num_shards, receivers_per_shard)
    )
    sort_key = F.xxhash64(F.lit(seed), "sender", "rank")
    receiver_window = Window.partitionBy("receiver").orderBy(sort_key, "sender", "rank")
    shuffled_df = (
        permuted_df.withColumn(
            "receiver", _assign_receiver(sender_sizes, receiver_sizes, seed)
        )
        .repartitionById(len(receiver_sizes), "receiver")
        .withColumn("slot", first_slot + F.row_number().over(receiver_window) - 1)
    )
    return table.restore(shuffled_df, shard=shard.cast("int"), slot=F.col("slot"))


def write_shards(df: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write each shard to a new ``shard=<n>`` Parquet directory. File name order matches slot order."""
    sharded_df = shuffle_into_shards(df, num_shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_transfer_counts(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, sender: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that ``sender`` transfers to each receiver.

    The sender range is repeatedly bisected, splitting receiver capacity between the two halves.
    Each split has its own seed, so every task that evaluates it gets the same sample.
    """
    low = 0
    high = len(sender_sizes)
    capacities = receiver_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = hypergeometric(
            rng, capacities, int(sender_sizes[low:middle].sum())
        )
        if sender < middle:
            high, capacities = middle, lower_counts
        else:
            low = middle
            capacities = capacities - lower_counts
    return capacities


def hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    Supports any 64-bit population size, whereas NumPy's sampler is limited to 10^9 items. Items are
    selected by Bernoulli sampling, and any surplus or shortfall is corrected the same way. All items
    are treated symmetrically, so the subset is exactly uniform.
    """
    counts = np.zeros_like(category_sizes)
    while shortfall := sample_size - int(counts.sum()):
        pool = category_sizes - counts if shortfall > 0 else counts
        counts = counts + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return counts


def _assign_receiver(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, seed: int
) -> Column:
    """Assign contiguous ranges of each sender's permuted rows to receivers by its transfer counts."""

    @F.arrow_udf("int")
    def lookup_receiver(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_sender, boundaries = None, None
        for sender, rank in batches:
            sender, rank = sender.to_numpy(), rank.to_numpy()
            receiver_ids = np.empty(len(rank), np.int32)
            for start, size in zip(*runs(sender)):
                if sender[start] != current_sender:
                    current_sender = sender[start]
                    boundaries = np.cumsum(
                        sample_transfer_counts(
                            sender_sizes, receiver_sizes, current_sender, seed
                        )
                    )
                run = slice(start, start + size)
                receiver_ids[run] = np.searchsorted(boundaries, rank[run], side="right")
            yield pa.array(receiver_ids)

    return lookup_receiver("sender", "rank")


def _balanced_sizes(total: int, num_partitions: int) -> np.ndarray:
    """Split ``total`` into partition sizes that differ by at most one, largest first."""
    return total // num_partitions + (
        np.arange(num_partitions) < total % num_partitions
    )


def _partition_offset(partition: Column, total: int, num_partitions: int) -> Column:
    """Return the sum of ``_balanced_sizes(total, num_partitions)`` before index ``partition``."""
    return partition.cast("bigint") * (total // num_partitions) + F.least(
        partition, F.lit(total % num_partitions)
    )
