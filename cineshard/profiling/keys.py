"""Key distribution profiling: value ranges, heavy hitters and join skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineshard.fragments.layout import (
    DEFAULT_FRAGMENTS,
    FRAGMENT,
    require_fragment_count,
)
from cineshard.fragments.schemes import RangeScheme, shared_bounds
from cineshard.functions.columns import named
from cineshard.operators.quantiles import compute_key_bounds


def compute_key_range(
    *key_dfs: DataFrame, num_fragments: int = DEFAULT_FRAGMENTS
) -> DataFrame:
    """Return ``min_key``, ``max_key`` and the fragment ``width`` across single-column DataFrames."""
    require_fragment_count(num_fragments)
    lower = F.col("min_key").cast("double")
    upper = F.col("max_key").cast("double")
    return compute_key_bounds(*key_dfs).select(
        lower, upper, ((upper - lower) / num_fragments).alias("width")
    )


def profile_join_load(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    num_fragments: int = DEFAULT_FRAGMENTS,
) -> DataFrame:
    """Return an equi-join's input and output row counts and hottest key per equal-width key range.

    The join is not executed. A key's output size is the product of its left and right row counts.
    """
    left_keys = left.select(named(left_key).alias("key"))
    right_keys = right.select(named(right_key))
    scheme = RangeScheme("key", shared_bounds(num_fragments, left_keys, right_keys))
    key_counts = (
        left_keys.withColumn("is_left", F.lit(True))
        .union(right_keys.select("*", F.lit(False)))
        .filter(scheme.covers())
        .groupBy("key")
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
    )
    output_rows = F.col("lefts") * F.col("rights")
    matched_rows = F.when(output_rows > 0, output_rows)
    fragment_stats = key_counts.groupBy(scheme.route().alias(FRAGMENT)).agg(
        F.sum("lefts").alias("left_rows"),
        F.sum("rights").alias("right_rows"),
        F.sum(output_rows).alias("joined_rows"),
        F.min_by("key", F.when(output_rows > 0, F.struct(-output_rows, "key"))).alias(
            "top_key"
        ),
        F.max(matched_rows).alias("top_key_rows"),
    )
    fragment_ids = left.sparkSession.range(num_fragments, numPartitions=1)
    return (
        fragment_ids.select(F.col("id").cast("int").alias(FRAGMENT))
        .join(fragment_stats, FRAGMENT, "left")
        .fillna(0, ["left_rows", "right_rows", "joined_rows"])
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return each column's non-null values with a relative frequency of at least ``support``.

    The first pass keeps ``2 / support`` counters per column, which guarantees no false negatives.
    The second pass counts only those candidates, so the counts are exact and the shuffle does not
    grow with key cardinality. The columns must have the same type.
    """
    candidates = df.stat.freqItems(list(columns), support / 2).first()
    candidate_cols = [
        F.when(
            named(name).isin([v for v in values if v is not None]), named(name)
        ).alias(name)
        for name, values in zip(columns, candidates)
    ]
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("share", F.col("estimated_rows") / total_rows)
        .filter(F.col("key_value").isNotNull() & (F.col("share") >= support))
        .drop("share")
    )
