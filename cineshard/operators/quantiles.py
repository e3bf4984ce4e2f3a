"""Min/max bounds and quantiles of a numeric column. Nulls, NaN and infinities are ignored."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.functions.columns import named
from cineshard.functions.numbers import is_finite
from cineshard.operators.ordering import POSITION, add_row_numbers
from cineshard.operators.sizing import estimate_partitions
from cineshard.sources.scratch import scratch_scope


def select_finite_values(df: DataFrame, column: str) -> DataFrame:
    """Select the finite values of ``column`` as ``value``, keeping duplicates."""
    return df.select(named(column).alias("value")).filter(is_finite(F.col("value")))


def compute_key_bounds(*key_dfs: DataFrame) -> DataFrame:
    """Return one ``(min_key, max_key)`` row across single-column DataFrames; both are null if empty."""
    values = reduce(
        DataFrame.union, (select_finite_values(df, df.columns[0]) for df in key_dfs)
    )
    return values.agg(F.min("value").alias("min_key"), F.max("value").alias("max_key"))


def compute_exact_quantiles(
    df: DataFrame, column: str, num_buckets: int
) -> list[float]:
    """Return the minimum of the n values, then those at ranks ``ceil(i * n / num_buckets)``, i = 1..num_buckets.

    Only ``column`` is sorted. Returns an empty list if there are no finite values.
    """
    with scratch_scope(df.sparkSession):
        ranked_df, num_values = add_row_numbers(
            select_finite_values(df, column), ["value"], start=1
        )
        if num_values == 0:
            return []
        ranks = [
            max(1, -(-i * num_values // num_buckets)) for i in range(num_buckets + 1)
        ]
        value_by_rank = dict(ranked_df.filter(F.col(POSITION).isin(ranks)).collect())
    return [
        (
            value_by_rank[rank]
            if isinstance(value_by_rank[rank], int)
            else float(value_by_rank[rank])
        )
        for rank in ranks
    ]


def estimate_range_bounds(
    df: DataFrame, column: str, num_buckets: int, accuracy: int = 5_000
) -> DataFrame:
    """Return ``(cut, bound)`` for split points 1 to ``num_buckets - 1`` between ranges of nearly equal size.

    A single pass builds one quantile sketch per partition, with few enough partitions for one task to
    merge them. Each bound is a value from the column with a rank error of at most ``n / accuracy``.
    """
    if num_buckets < 2:
        raise ValueError(f"cutting needs at least two parts, not {num_buckets}")
    bounds = F.percentile_approx(
        "value", [i / num_buckets for i in range(1, num_buckets)], accuracy
    )
    return (
        select_finite_values(df, column)
        .coalesce(estimate_partitions(df))
        .agg(bounds.alias("bounds"))
        .select(F.posexplode("bounds").alias("cut", "bound"))
        .withColumn("cut", F.col("cut") + 1)
    )
