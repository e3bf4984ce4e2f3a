"""Evaluates recommendations against the movies that users subsequently rated."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.operators.bundles import bundled, unbundled
from cineshard.operators.sizing import estimate_partitions_for_memory
from cineshard.operators.skew import find_hot_keys

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RATING_KEY = ["userid", "movieid"]
_COUNTS = ["listed", "rated", "hit"]


def hit_rates(
    recs: DataFrame, holdout: DataFrame, rec_count: int | None = None
) -> DataFrame:
    """Return one row of metrics for users with both recommendations and ``holdout`` ratings.

    A hit is a recommended movie that the user rated in ``holdout``. ``precision`` is hits divided
    by recommendations, and ``recall`` is hits divided by holdout ratings.

    ``rec_count`` is the approximate row count of ``recs`` and affects only partitioning. Pass it
    when ``recs`` is expensive to compute twice.
    """
    per_user = _count_hits_per_user(
        recs, holdout, recs.count() if rec_count is None else rec_count
    )
    return per_user.filter((F.col("listed") > 0) & (F.col("rated") > 0)).agg(
        F.count("*").alias("users"),
        F.count_if(F.col("hit") > 0).alias("users_with_hit"),
        F.coalesce(F.sum("hit"), F.lit(0)).alias("hits"),
        F.try_divide(F.sum("hit"), F.sum("listed")).alias("precision"),
        F.try_divide(F.sum("hit"), F.sum("rated")).alias("recall"),
    )


def _count_hits_per_user(
    recs: DataFrame, holdout: DataFrame, rec_count: int
) -> DataFrame:
    """Count the ``listed``, ``rated`` and ``hit`` movies for each user.

    Both inputs are packed into bundles and shuffled once, into user buckets whose size stays
    constant as the input grows. Hot users in ``holdout`` are salted by movie to avoid skew.
    """
    recommended = recs.select(*_RATING_KEY, F.lit(True).alias("is_listed"))
    combined = recommended.union(holdout.select(*_RATING_KEY, F.lit(False)))
    num_buckets = estimate_partitions_for_memory(
        combined.sparkSession, rec_count + holdout.count(), in_arrow=True
    )
    hot_users = find_hot_keys(holdout, "userid")
    bucket_hash = F.xxhash64("userid", F.when(hot_users.is_hot(), F.col("movieid")))
    schema = combined.select(
        "userid", *(F.lit(None).cast("bigint").alias(name) for name in _COUNTS)
    ).schema
    counts = (
        bundled(combined, F.pmod(bucket_hash, F.lit(num_buckets)))
        .repartition(num_buckets, "target")
        .groupBy("target")
        .applyInArrow(_count_bucket_hits, schema)
    )
    if not hot_users:
        return counts
    return counts.groupBy("userid").agg(*(F.sum(name).alias(name) for name in _COUNTS))


def _count_bucket_hits(bundles: pa.Table) -> pa.Table:
    """Compute a bucket's per-user counts. As in a join, duplicates multiply and nulls never match."""
    grouped = unbundled(bundles).group_by(_RATING_KEY, use_threads=False)
    pairs = grouped.aggregate([("is_listed", "sum"), ([], "count_all")])
    recommended = pairs["is_listed_sum"].cast("int64").to_numpy()
    rated = pairs["count_all"].to_numpy() - recommended
    hits = (
        recommended
        * rated
        * pc.and_(*(pairs[name].is_valid() for name in _RATING_KEY)).to_numpy()
    )
    columns = [
        pairs["userid"],
        np.maximum(recommended, hits),
        np.maximum(rated, hits),
        hits,
    ]
    by_user = pa.table(columns, ["userid", *_COUNTS]).group_by(
        "userid", use_threads=False
    )
    return by_user.aggregate([(name, "sum") for name in _COUNTS]).rename_columns(
        ["userid", *_COUNTS]
    )
