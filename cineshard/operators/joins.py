"""An inner equi-join of two arbitrary tables, either of which may have hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.functions.columns import named, require_unused_names
from cineshard.operators.sizing import fits_broadcast, estimate_partitions_for_rows
from cineshard.operators.skew import KeyRowCounts, find_hot_keys
from cineshard.sources.tables import Table

_KEY = "_join_key"
_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"
# Keys with more broadcast-side rows than this fan out enough to need repartitioning on the large side.
_MAX_UNSALTED_FANOUT = 32


def join_with_suffix(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    suffix: str = "1",
    key_row_counts: Sequence[KeyRowCounts | None] = (None, None),
) -> DataFrame:
    """Inner join on the keys, returning all left columns, then all right columns with ``suffix``.

    Null keys never match, and duplicate keys produce every combination. A side within the broadcast
    threshold is broadcast after the other side's high-fanout rows are repartitioned. Otherwise, a key
    that is hot on one side is salted there and replicated on the other; if hot on both, it gets two salts.
    ``key_row_counts`` optionally gives precomputed counts of each side's top keys, in the common key type.
    """
    suffixed_cols = [name + suffix for name in right.columns]
    require_unused_names(left.columns, suffixed_cols)
    require_unused_names(
        [*left.columns, *suffixed_cols], [_KEY, _LEFT_SALT, _RIGHT_SALT]
    )

    all_keys = left.select(named(left_key)).union(right.select(named(right_key)))
    key_type = all_keys.schema[0].dataType
    left, right = (
        side.filter(named(key).isNotNull()).withColumn(_KEY, named(key).cast(key_type))
        for side, key in (
            (left, left_key),
            (right.toDF(*suffixed_cols), right_key + suffix),
        )
    )
    join_keys = [_KEY]
    if fits_broadcast(right):
        left, right = _repartition_high_fanout_keys(left, right)
    elif fits_broadcast(left):
        right, left = _repartition_high_fanout_keys(right, left)
    else:
        left_hot_keys = find_hot_keys(left, _KEY, known=key_row_counts[0])
        right_hot_keys = find_hot_keys(right, _KEY, known=key_row_counts[1])
        if left_hot_keys:
            left, right = left_hot_keys.split(
                left, _LEFT_SALT
            ), left_hot_keys.replicate(right, _LEFT_SALT)
            join_keys.append(_LEFT_SALT)
        if right_hot_keys:
            right, left = right_hot_keys.split(
                right, _RIGHT_SALT
            ), right_hot_keys.replicate(left, _RIGHT_SALT)
            join_keys.append(_RIGHT_SALT)
    return left.join(right, join_keys).drop(*join_keys)


def join_tables(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    output: Table,
    suffix: str = "1",
) -> DataFrame:
    """Overwrite ``output`` with the result of ``join_with_suffix`` and return the stored rows."""
    output.replace(join_with_suffix(left, right, left_key, right_key, suffix))
    return output.read()


def _repartition_high_fanout_keys(
    large_df: DataFrame, small_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Repartition only the ``large_df`` rows with high-fanout keys. ``small_df`` must fit in a broadcast."""
    high_fanout_keys = (
        small_df.groupBy(_KEY).count().filter(F.col("count") > _MAX_UNSALTED_FANOUT)
    )
    if high_fanout_keys.isEmpty():
        return large_df, small_df
    high_fanout_keys = F.broadcast(high_fanout_keys)
    output_row_count = (
        large_df.select(_KEY)
        .join(high_fanout_keys, _KEY)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
    num_partitions = estimate_partitions_for_rows(
        large_df.sparkSession, output_row_count
    )
    repartitioned_df = large_df.join(high_fanout_keys, _KEY, "left_semi").repartition(
        num_partitions
    )
    return large_df.join(high_fanout_keys, _KEY, "left_anti").union(
        repartitioned_df
    ), F.broadcast(small_df)
