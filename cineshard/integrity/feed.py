"""Validates the raw rating feed against the data model and upserts it into ``ratings``.

A feed row has ``seq``, ``userid``, ``movieid``, a double ``rating`` and ``rated_at``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.model import MAX_RATING, MIN_RATING, PARENT_TABLE_BY_KEY, RATING_TYPE
from cineshard.operators.sizing import prune_lookup, split_by_keys
from cineshard.operators.skew import find_join_hot_keys, salted_join
from cineshard.session import run_concurrently
from cineshard.sources.datasets import TableProvider
from cineshard.sources.scratch import saved
from cineshard.sources.warehouse import Warehouse

PASSED = "passed"
UNUSABLE_TABLE = "unusable_ratings"

_RATING_KEY = ["userid", "movieid"]
_KEPT = "kept"
_ROUNDING_MARGIN = 0.05


def rounded_rating() -> Column:
    """Round the rating to one decimal, half away from zero. NaN and overflow become null."""
    return F.col("rating").try_cast(RATING_TYPE)


def is_rounded_rating_valid() -> Column:
    """Check whether ``rounded_rating`` is in range, avoiding the expensive decimal cast."""
    rating = F.col("rating")
    return (rating > MIN_RATING - _ROUNDING_MARGIN) & (
        rating < MAX_RATING + _ROUNDING_MARGIN
    )


def validate_feed_rows(
    feed: DataFrame, model: TableProvider, new_pairs_only: bool = False
) -> DataFrame:
    """Add ``verdict``: the first of ``not_null``, ``domain``, ``foreign_key`` or ``passed`` to apply.

    With ``new_pairs_only``, a user-movie pair that already exists in ``ratings`` fails as
    ``primary_key``. Duplicates within the feed are not checked.

    Only the feed's distinct ids are joined to the parent tables. As long as the orphan ids are few
    enough to broadcast, the foreign key checks do not shuffle the feed rows.
    """
    orphan_checks = [
        partial(_find_orphan_ids, feed, model, column) for column in _RATING_KEY
    ]
    flagged = feed
    for column, orphan_ids in zip(
        _RATING_KEY, run_concurrently(feed.sparkSession, orphan_checks)
    ):
        flagged = _flag_matching_keys(flagged, feed, orphan_ids, f"unknown_{column}")
    has_null = F.greatest(
        *(F.isnull(column) for column in (*_RATING_KEY, "rating", "rated_at"))
    )
    verdict = (
        F.when(has_null, "not_null")
        .when(~is_rounded_rating_valid(), "domain")
        .when(F.col("unknown_userid") | F.col("unknown_movieid"), "foreign_key")
    )
    if new_pairs_only:
        existing_keys = prune_lookup(
            model["ratings"].select(*_RATING_KEY), feed, *_RATING_KEY
        )
        flagged = _flag_matching_keys(flagged, feed, existing_keys, "taken")
        verdict = verdict.when(F.col("taken"), "primary_key")
    return flagged.select(*feed.columns, verdict.otherwise(PASSED).alias("verdict"))


def merge_feed(feed: DataFrame, model: TableProvider, output: Warehouse) -> DataFrame:
    """Write ``ratings`` with the valid feed rows upserted, and quarantine the invalid ones.

    For each user-movie pair the latest ``ts`` wins. Ties prefer the feed over the existing row,
    then the highest ``seq``, so the merge is idempotent. Returns the merged rows with their
    ``outcome``: ``kept``, ``updated`` or ``inserted``.

    The existing table is shuffled once. If the feed is small enough to broadcast, only the rows
    matching its keys are shuffled.
    """
    validated = saved(validate_feed_rows(feed, model))
    valid_rows = validated.filter(F.col("verdict") == PASSED)
    invalid_rows = validated.filter(F.col("verdict") != PASSED)
    affected, unaffected = split_by_keys(model["ratings"], valid_rows, *_RATING_KEY)
    merged = saved(_get_latest_ratings(affected, valid_rows))
    merged = merged.unionByName(unaffected.withColumn("outcome", F.lit(_KEPT)))
    run_concurrently(
        output.spark,
        [
            lambda: output.table("ratings").replace(merged.drop("outcome")),
            lambda: output.table(UNUSABLE_TABLE).replace(invalid_rows),
        ],
    )
    return merged


def _get_latest_ratings(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest rating per user-movie pair across both inputs, with its ``outcome``."""
    update = F.struct(
        F.unix_seconds("rated_at").alias("ts"), "seq", rounded_rating().alias("rating")
    )
    updates = feed.groupBy(*_RATING_KEY).agg(F.max(update).alias("offer"))
    is_new = F.isnull("ts")
    is_newer = F.col("offer.ts") >= F.col("ts")
    values = (
        F.when(is_new | is_newer, F.col(f"offer.{name}"))
        .otherwise(F.col(name))
        .alias(name)
        for name in ("rating", "ts")
    )
    outcome = F.when(is_new, "inserted").when(is_newer, "updated").otherwise(_KEPT)
    return existing.join(updates, _RATING_KEY, "full").select(
        *_RATING_KEY, *values, outcome.alias("outcome")
    )


def _find_orphan_ids(feed: DataFrame, model: TableProvider, column: str) -> DataFrame:
    """Return the distinct ids in ``column`` with no parent, materialised so their size is known."""
    parents = prune_lookup(
        model[PARENT_TABLE_BY_KEY[column]].select(column), feed, column
    )
    return saved(
        feed.select(column).dropna().distinct().join(parents, column, "left_anti")
    )


def _flag_matching_keys(
    df: DataFrame, feed: DataFrame, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true where the feed row matches one of ``keys``, otherwise null."""
    hot_keys = find_join_hot_keys(feed, keys, *keys.columns)
    return salted_join(df, keys.withColumn(flag_col, F.lit(True)), hot_keys, "left")
