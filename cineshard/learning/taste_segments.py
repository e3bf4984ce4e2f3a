"""Clusters active users into segments by the genres they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.learning.vectors import sparse_vector
from cineshard.operators.ordering import POSITION, add_row_numbers
from cineshard.operators.sizing import estimate_partitions_for_memory
from cineshard.operators.skew import find_hot_keys, salted_join, aggregate_in_partitions
from cineshard.reports.genres import get_genre_links
from cineshard.sources.datasets import TableProvider
from cineshard.sources.scratch import saved
from cineshard.sources.tables import Table

# K-means stops when no centroid moves further than this: one percentage point of a genre's share.
_CONVERGENCE_TOLERANCE = 0.01


def segment_users(
    model: TableProvider,
    centroids: Table,
    num_segments: int = 6,
    min_ratings: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Run k-means on users with at least ``min_ratings`` and return ``(userid, segment, distance)``.

    A user's profile is the share of their rated movies per genre name. Profiles are sparse, so any
    number of genres is supported. ``centroids`` is overwritten with each segment's size and mean
    profile, omitting zeros. ``distance`` is the squared Euclidean distance to that mean.
    """
    names, num_genres = add_row_numbers(
        model["genres"].select("name").distinct(), ["name"]
    )
    profiles = saved(_build_genre_profiles(model, names, min_ratings))
    if not num_genres or profiles.isEmpty():
        assignments = saved(profiles.withColumn("segment", F.lit(0)))
    else:
        vector = sparse_vector(
            num_genres, F.col(f"profile.{POSITION}"), F.col("profile.share")
        )
        features = profiles.withColumn("features", vector)
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE,
            predictionCol="segment",
        )
        assignments = saved(kmeans.fit(features).transform(features).drop("features"))

    sizes = assignments.groupBy("segment").agg(F.count("*").alias("users"))
    totals = (
        assignments.select("segment", F.inline("profile"))
        .groupBy("segment", "name")
        .sum("share")
    )
    mean_entry = F.when(
        F.col("name").isNotNull(),
        F.struct("name", F.col("sum(share)") / F.col("users")),
    )
    centroids.replace(
        sizes.join(totals, "segment", "left")
        .groupBy("segment", "users")
        .agg(F.map_from_entries(F.collect_list(mean_entry)).alias("mean_profile"))
    )
    user_profile = F.map_from_arrays("profile.name", "profile.share")
    diffs = F.map_zip_with(
        user_profile, "mean_profile", lambda _, a, b: F.zeroifnull(a) - F.zeroifnull(b)
    )
    distance = F.aggregate(
        F.map_values(diffs), F.lit(0.0), lambda acc, diff: acc + diff * diff
    )
    with_centroids = salted_join(assignments, centroids.read(), "segment")
    return with_centroids.select("userid", "segment", distance.alias("distance"))


def _build_genre_profiles(
    model: TableProvider, names: DataFrame, min_ratings: int
) -> DataFrame:
    """Build a sorted array of ``(position, name, share)`` for the genres each active user rated."""
    genre_links = get_genre_links(model).select("movieid", "name").distinct()
    ratings = model["ratings"].select("userid", "movieid")
    num_partitions = estimate_partitions_for_memory(
        ratings.sparkSession, ratings.count()
    )
    hot_users = find_hot_keys(ratings, "userid")
    user_counts = aggregate_in_partitions(
        ratings, hot_users, num_partitions, [F.count("*").alias("ratings")]
    )
    with_genres = salted_join(ratings, genre_links, "movieid", tasks=num_partitions)
    genre_counts = aggregate_in_partitions(
        with_genres, hot_users, num_partitions, [F.count("*").alias("count")], ["name"]
    )
    genre_share = F.struct(
        POSITION, "name", (F.col("count") / F.col("ratings")).alias("share")
    )
    return (
        user_counts.filter(F.col("ratings") >= min_ratings)
        .join(salted_join(genre_counts, names, "name"), "userid", "left")
        .groupBy("userid")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("count") > 0, genre_share))).alias(
                "profile"
            )
        )
    )
