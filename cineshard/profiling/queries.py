"""Key profiling queries for a dataset's rating feed and box-office revenue."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.operators.quantiles import estimate_range_bounds
from cineshard.profiling.halving import bisect_oversized_ranges
from cineshard.profiling.keys import (
    find_heavy_hitters,
    profile_join_load,
    compute_key_range,
)
from cineshard.sources.datasets import Dataset


def key_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds and range width for the two sort keys and the join key across both tables."""
    dataset = Dataset(spark, data_dir)
    feed = dataset["movierating"]
    boxoffice = dataset["boxoffice"]
    tables_by_key = {
        "rating": [feed],
        "collection": [boxoffice],
        "movieid": [feed, boxoffice],
    }

    def compute_bounds(key: str) -> DataFrame:
        key_range = compute_key_range(
            *(table.select(key) for table in tables_by_key[key])
        )
        return key_range.select(F.lit(key).alias("subject"), "*")

    return reduce(DataFrame.union, map(compute_bounds, tables_by_key))


def join_fragment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the join of feed and box-office data over five equal-width movie id ranges."""
    dataset = Dataset(spark, data_dir)
    return profile_join_load(
        dataset["movierating"], dataset["boxoffice"], "movieid", "movieid"
    )


def split_oversized_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect revenue ranges until no splittable range contains more than 5% of the rows."""
    return bisect_oversized_ranges(Dataset(spark, data_dir)["boxoffice"], "collection")


def approx_range_bounds(
    spark: SparkSession, data_dir: str, num_ranges: int = 20
) -> DataFrame:
    """Estimate the boundaries of revenue ranges with roughly equal row counts."""
    return estimate_range_bounds(
        Dataset(spark, data_dir)["boxoffice"], "collection", num_ranges
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies and users that each account for at least 1% of the rating feed."""
    return find_heavy_hitters(
        Dataset(spark, data_dir)["movierating"], ["movieid", "userid"]
    )
