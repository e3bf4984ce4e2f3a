"""Find movie pairs rated by largely the same users, such as sequels or duplicate listings.

This is a set-similarity join with prefix filtering (Bayardo, Ma and Srikant, WWW 2007). Users are
ordered by rating count, and candidate pairs are generated only from the least active two thirds
of each movie's audience. Accounts that rate nearly everything therefore generate no candidates,
yet no qualifying pair is missed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineshard.operators.cooccurrence import compute_cooccurrences
from cineshard.operators.skew import look_up_pair_values, salted_join
from cineshard.sources.scratch import saved

# Users whose rating counts differ by less than this factor may share an activity level.
_LEVEL_FACTOR = 1.1
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_FLOAT_TOLERANCE_FACTOR = 1 - 1e-9
_MOVIE_PAIR_KEY = ["movieid_a", "movieid_b"]


def find_similar_audiences(
    ratings: DataFrame, min_overlap: float = 0.5, min_audience: int = 10
) -> DataFrame:
    """Return ``(movieid_a, movieid_b, common_users, overlap)`` for pairs meeting ``min_overlap``.

    The overlap is the Jaccard similarity: users who rated both movies over users who rated either.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError(f"min_overlap must be in (0, 1], not {min_overlap}")
    interactions = ratings.select("userid", "movieid")
    candidates = saved(_find_candidate_pairs(interactions, min_overlap, min_audience))

    raters = salted_join(
        interactions.withColumnRenamed("movieid", "movieid_a"), candidates, "movieid_a"
    )
    common_raters = raters.join(
        interactions.toDF("userid", "movieid_b"), ["userid", "movieid_b"]
    )
    overlap = F.col("common_users") / (F.col("audiences") - F.col("common_users"))
    return (
        common_raters.groupBy(*_MOVIE_PAIR_KEY, "audiences")
        .agg(F.count("*").alias("common_users"))
        .select(*_MOVIE_PAIR_KEY, "common_users", overlap.alias("overlap"))
        .filter(F.col("overlap") >= min_overlap)
    )


def _find_candidate_pairs(
    interactions: DataFrame, min_overlap: float, min_audience: int
) -> DataFrame:
    """Return pairs that could meet ``min_overlap`` given their sizes and common prefix raters.

    A pair's intersection must be at least ``min_fraction`` of its summed audience sizes. Common
    raters are counted exactly up to the lower of the two cutoffs, and any others are in that
    movie's suffix. Since a suffix is at most ``min_fraction`` of its audience, the prefixes must
    share at least ``min_fraction`` of the smaller audience.
    """
    min_fraction = min_overlap / (1 + min_overlap) * _FLOAT_TOLERANCE_FACTOR
    rating_counts = interactions.groupBy("userid").agg(F.count("*").alias("size"))
    level = F.floor(F.log(_LEVEL_FACTOR, "size")).cast("int")
    with_levels = saved(
        salted_join(interactions, rating_counts.withColumn("level", level), "userid")
    )
    cutoffs = saved(_compute_prefix_cutoffs(with_levels, min_fraction, min_audience))

    min_common = F.ceil(F.col("audience") * min_fraction)
    prefixes = (
        salted_join(with_levels.filter(F.col("size") > 1), cutoffs, "movieid")
        .filter(F.col("level") <= F.col("cutoff"))
        .select("userid", "size", "movieid", "audience", F.lit(1), min_common)
        .toDF("group", "group_size", "item", "item_size", "weight", "needed")
    )
    sorted_ids = F.least("item", "partner"), F.greatest("item", "partner")
    pairs = saved(
        compute_cooccurrences(prefixes)
        .select(*sorted_ids, "common")
        .toDF(*_MOVIE_PAIR_KEY, "common")
    )
    pairs_with_cutoffs = look_up_pair_values(
        pairs, _MOVIE_PAIR_KEY, cutoffs.select("movieid", F.struct("*"))
    )

    a = F.col("of_movieid_a")
    b = F.col("of_movieid_b")
    suffix_size = F.when(a.cutoff <= b.cutoff, a.left_out).otherwise(b.left_out)
    max_common = F.least(F.col("common") + suffix_size, a.audience, b.audience)
    audience_sum = (a.audience + b.audience).alias("audiences")
    return pairs_with_cutoffs.filter(max_common >= audience_sum * min_fraction).select(
        *_MOVIE_PAIR_KEY, audience_sum
    )


def _compute_prefix_cutoffs(
    interactions: DataFrame, max_suffix_fraction: float, min_audience: int
) -> DataFrame:
    """Return each movie's ``audience`` size, prefix ``cutoff`` level and suffix size (``left_out``).

    Raters are pre-aggregated by level, so each window partition has at most a few hundred rows.
    """
    movie_window = Window.partitionBy("movieid")
    return (
        interactions.groupBy("movieid", "level")
        .count()
        .withColumn("audience", F.sum("count").over(movie_window))
        .withColumn(
            "left_out",
            F.col("audience") - F.sum("count").over(movie_window.orderBy("level")),
        )
        .filter(F.col("audience") >= min_audience)
        .filter(F.col("left_out") <= F.col("audience") * max_suffix_fraction)
        .groupBy("movieid", "audience")
        .agg(F.min("level").alias("cutoff"), F.max("left_out").alias("left_out"))
    )
