"""Computes a cross join in tiles of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.operators.sizing import estimate_partitions

TILE_ROWS = 512


def tiled_cross_join(
    large_df: DataFrame, small_df: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cross join ``large_df`` with ``small_df``. Use when the full Cartesian product is required.

    ``small_df`` is counted and hashed into tiles, and ``large_df`` into enough slices to occupy all tasks.
    Each tile-slice pair has its own join key, so neither side has to fit in memory.
    """
    num_partitions = estimate_partitions(large_df)
    num_tiles = max(1, math.ceil(small_df.count() / tile_rows))
    num_slices = math.ceil(4 * num_partitions / num_tiles)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.hash(*df.columns), num_buckets)
        )
        return bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    join_keys = ["_tile", "_slice"]
    sliced_df = bucket_and_replicate(
        large_df, "_slice", num_slices, "_tile", num_tiles
    ).repartition(num_partitions, *join_keys)
    return sliced_df.join(
        bucket_and_replicate(small_df, "_tile", num_tiles, "_slice", num_slices),
        join_keys,
    ).drop(*join_keys)
