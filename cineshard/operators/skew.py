"""Detects hot keys that would overload a single task and salts them in joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle
and nothing downstream reuses its partitioning. A join of facts with their own per-key totals meets
neither condition, so such joins are salted here.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.functions.columns import named, quote_identifier, stable_row_hash
from cineshard.operators.sizing import fits_broadcast
from cineshard.session import get_shuffle_partitions

# Session config: keys with fewer rows than this are never salted.
HOT_KEY_ROWS_SETTING = "spark.cineshard.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000
# Expected number of sampled rows for the smallest key that can be hot.
_SAMPLED_ROWS_PER_KEY = 100
_SALT = "_salt"

# Estimated row counts of a table's most frequent keys, by key hash. None maps to the table total.
KeyRowCounts = Mapping[int | None, float]


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of the key columns. ``pieces`` maps each key hash to its salt bucket count.

    ``key_hash`` is the SQL expression for that hash. It casts the columns to the types they had
    during detection, since the same number hashes differently as ``int`` and as ``bigint``.
    """

    columns: tuple[str, ...]
    pieces: Mapping[int, int] = field(default_factory=dict)
    key_hash: str = ""

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        return self._is_among(self.pieces) if self.pieces else F.lit(False)

    def split(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt combines the row hash, which spreads a key held in a single input partition, with
        the partition ID, which spreads identical rows. Unlike a random salt, it stays the same
        when a failed task is retried.
        """
        salt_hash = F.shiftright(stable_row_hash(df), 32) + F.spark_partition_id()
        salt = F.when(self.is_hot(), F.pmod(salt_hash, self._piece_count())).otherwise(
            0
        )
        return df.withColumn(salt_col, salt.cast("int"))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        count_expr = F.when(~self.is_hot(), 1)
        for salt_count in sorted(set(self.pieces.values())):
            keys = [key for key, count in self.pieces.items() if count == salt_count]
            count_expr = count_expr.when(self._is_among(keys), salt_count)
        return count_expr

    def _is_among(self, hashes: Iterable[int]) -> Column:
        return F.expr(f"{self.key_hash} IN ({', '.join(f'{h}L' for h in hashes)})")


def find_hot_keys(
    df: DataFrame, *columns: str, known: KeyRowCounts | None = None
) -> HotKeys:
    """Find keys, including null, that fill more than half of an average shuffle partition.

    There can be at most two such keys per partition, which bounds the rows collected to the
    driver. Detection samples the key columns, and the result affects only partitioning, never
    which rows are processed. Sampling is skipped if the table is small enough to broadcast, or
    if key counts from ``profile_key`` are passed as ``known``.
    """
    if fits_broadcast(df):
        return HotKeys(columns)
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows, fraction = _get_sampling_params(spark)
    key_hash = _build_key_hash_sql(df, columns)
    if known is None:
        sample = df.selectExpr(f"{key_hash} AS key").sample(fraction, seed=0)
        top_keys = (
            sample.rollup("key")
            .count()
            .orderBy(F.desc("count"))
            .limit(2 * num_partitions + 1)
        )
        counts = dict(top_keys.collect())
    else:
        counts = {key: n * fraction for key, n in known.items()}
    rows_per_partition = counts.pop(None, 0) / num_partitions
    threshold = max(rows_per_partition / 2, min_rows * fraction)
    salt_counts = {
        key: _compute_salt_count(n / rows_per_partition)
        for key, n in counts.items()
        if n > threshold
    }
    return HotKeys(columns, salt_counts, key_hash)


def profile_key(df: DataFrame, column: str) -> tuple[list, KeyRowCounts]:
    """Compute a key's exact min and max, if any, and estimate its top value counts in one pass.

    Every row is aggregated into a global group, and sampled rows also into their key's group.
    """
    spark, key = df.sparkSession, named(column)
    _, fraction = _get_sampling_params(spark)
    global_group = F.lit(0)
    key_group = F.expr(_build_key_hash_sql(df, [column]))
    groups = F.when(F.rand(0) < fraction, F.array(global_group, key_group)).otherwise(
        F.array(global_group)
    )
    stats = (
        df.select(key.alias("value"), F.explode(groups).alias("key"))
        .groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
        .orderBy(F.col("key") != global_group, F.desc("n"))
        .limit(2 * get_shuffle_partitions(spark) + 1)
        .collect()
    )
    if not stats:
        return [], {}
    total, *top_keys = stats
    return [total.least, total.most], {None: total.n} | {
        row.key: row.n / fraction for row in top_keys
    }


def find_join_hot_keys(facts: DataFrame, lookup: DataFrame, *columns: str) -> HotKeys:
    """Find the join keys of ``facts`` that need salting; none if ``lookup`` can be broadcast."""
    return (
        HotKeys(columns) if fits_broadcast(lookup) else find_hot_keys(facts, *columns)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | HotKeys,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, with a ``lookup`` that has few rows per key.

    ``on`` names the join keys. Pass ``HotKeys`` instead to reuse them across joins, or when
    ``facts`` is expensive to compute twice. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. ``tasks`` sets the number of partitions, unless the lookup is broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot repeat its right side")
    if isinstance(on, HotKeys):
        hot_keys = on
    else:
        hot_keys = find_join_hot_keys(
            facts, lookup, *([on] if isinstance(on, str) else on)
        )
    join_keys = list(hot_keys.columns)
    if hot_keys:
        facts, lookup, join_keys = (
            hot_keys.split(facts, _SALT),
            hot_keys.replicate(lookup, _SALT),
            [*join_keys, _SALT],
        )
    if tasks and not fits_broadcast(lookup):
        facts, lookup = (
            side.repartition(tasks, *map(named, join_keys)) for side in (facts, lookup)
        )
    joined = facts.join(lookup, join_keys, how)
    return joined.drop(_SALT) if hot_keys else joined


def aggregate_in_partitions(
    df: DataFrame,
    hot_keys: HotKeys,
    tasks: int,
    agg_exprs: Sequence[Column],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute aliased counts and sums, grouped by ``hot_keys.columns`` and ``extra_keys``.

    Intended for groups of a few rows each, where map-side aggregation would hold a whole input
    partition in a hash table for little benefit. Rows are instead repartitioned first into
    ``tasks`` partitions by ``hot_keys.columns``, with hot keys salted.
    """
    group_keys = [*hot_keys.columns, *extra_keys]
    if hot_keys:
        salted = hot_keys.split(df, _SALT).repartition(tasks, *hot_keys.columns, _SALT)
        df = salted.groupBy(*group_keys, _SALT).agg(*agg_exprs)
        agg_exprs = [
            F.sum(name).alias(name) for name in df.drop(*group_keys, _SALT).columns
        ]
    return df.repartition(tasks, *hot_keys.columns).groupBy(*group_keys).agg(*agg_exprs)


def look_up_pair_values(
    pairs: DataFrame, key_cols: Sequence[str], values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up each of ``key_cols`` in a key-value table and add the value as ``of_<key_col>``."""
    joined = pairs
    for key_col in key_cols:
        lookup = values.toDF(key_col, f"of_{key_col}")
        joined = salted_join(
            joined, lookup, find_join_hot_keys(pairs, lookup, key_col), how
        )
    return joined


def _get_sampling_params(spark: SparkSession) -> tuple[int, float]:
    """Return the minimum row count of a hot key and the sampling fraction needed to detect it."""
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    return min_rows, min(1.0, _SAMPLED_ROWS_PER_KEY / min_rows)


def _build_key_hash_sql(df: DataFrame, columns: Sequence[str]) -> str:
    dtypes = df.select(*map(named, columns)).dtypes
    keys = ", ".join(
        f"try_cast({quote_identifier(name)} AS {dtype})" for name, dtype in dtypes
    )
    return f"xxhash64({keys})"


def _compute_salt_count(partitions_filled: float) -> int:
    """Return a salt count at which each bucket fills at most a quarter of a partition.

    Rounding up to a power of two limits the number of ``CASE WHEN`` branches.
    """
    return 2 ** math.ceil(math.log2(4 * partitions_filled))
