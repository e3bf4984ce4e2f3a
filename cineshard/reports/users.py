"""Reports by user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.functions.numbers import high_precision_ratio, rating_sum
from cineshard.model import LIKE_THRESHOLD
from cineshard.operators.ranking import top_per_group
from cineshard.operators.sizing import estimate_partitions_for_memory
from cineshard.operators.skew import find_hot_keys, salted_join, aggregate_in_partitions
from cineshard.reports.genres import get_genre_memberships
from cineshard.reports.totals import average, aggregate_rating_totals
from cineshard.sources.datasets import TableProvider
from cineshard.sources.scratch import saved


def get_user_ratings(ratings: DataFrame, userid: int | None) -> DataFrame:
    """Return a user's ``(movieid, rating)`` rows, or no rows if ``userid`` is ``None``."""
    return ratings.filter(F.col("userid") == userid).select("movieid", "rating")


def find_borderline_user(ratings: DataFrame, min_ratings: int = 4) -> int | None:
    """Find the user whose mean rating is closest to the like threshold, taking the lowest id on ties.

    This user is the hardest case for the recommender, so single-user jobs use them by default.
    Returns ``None`` if no user has at least ``min_ratings`` ratings.
    """
    rating_count = F.col("rating_count")
    sum_deviation = F.abs(F.col("rating_sum") - rating_count * LIKE_THRESHOLD)
    active_users = aggregate_rating_totals(ratings, "userid").filter(
        rating_count >= min_ratings
    )
    ranked_users = active_users.select(
        high_precision_ratio(sum_deviation, rating_count).alias("gap"), "userid"
    ).sort("gap", "userid")
    closest_user = ranked_users.first()
    return None if closest_user is None else closest_user.userid


def resolve_userid(ratings: DataFrame, userid: int | None) -> int | None:
    """Return ``userid`` if given, otherwise fall back to ``find_borderline_user``."""
    return find_borderline_user(ratings) if userid is None else userid


def aggregate_user_genre_totals(model: TableProvider) -> DataFrame:
    """Aggregate rating totals by user and genre name. A movie counts once per genre name."""
    ratings = model["ratings"].select("userid", "movieid", "rating")
    num_partitions = estimate_partitions_for_memory(
        ratings.sparkSession, ratings.count()
    )
    genre_ratings = salted_join(
        ratings, get_genre_memberships(model), "movieid", tasks=num_partitions
    )
    agg_exprs = [F.count("*").alias("rating_count"), rating_sum().alias("rating_sum")]
    return aggregate_in_partitions(
        genre_ratings,
        find_hot_keys(ratings, "userid"),
        num_partitions,
        agg_exprs,
        ["name"],
    )


def build_user_profiles(model: TableProvider) -> DataFrame:
    """Return each user's rating count, tag count, mean rating and most-rated genre."""
    ratings = model["ratings"].select("userid", "rating", F.lit(False).alias("is_tag"))
    tags = model["tags"].select("userid", F.lit(True).alias("is_tag"))
    users = model["users"]
    activity = ratings.unionByName(tags, allowMissingColumns=True)
    num_partitions = estimate_partitions_for_memory(
        users.sparkSession, max(users.count(), activity.count())
    )
    agg_exprs = [
        F.count_if(~F.col("is_tag")).alias("rating_count"),
        F.count_if("is_tag").alias("tag_count"),
        rating_sum().alias("rating_sum"),
    ]
    user_totals = aggregate_in_partitions(
        activity, find_hot_keys(activity, "userid"), num_partitions, agg_exprs
    )
    top_genres = top_per_group(
        aggregate_user_genre_totals(model),
        "userid",
        [F.desc("rating_count"), "name"],
        1,
    ).select(
        "userid", F.col("name").alias("top_genre"), average().alias("top_genre_average")
    )
    return (
        users.repartition(num_partitions, "userid")
        .join(user_totals, "userid", "left")
        .join(saved(top_genres), "userid", "left")
        .fillna(0, ["rating_count", "tag_count"])
        .select(
            "userid",
            "rating_count",
            "tag_count",
            average(),
            "top_genre",
            "top_genre_average",
        )
    )
