"""Decompose ratings into a global mean, a per-movie bias and a per-user bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.operators.skew import HotKeys, find_hot_keys, salted_join
from cineshard.reports.totals import average, aggregate_movie_totals, merge_totals_exprs
from cineshard.sources.scratch import saved

# Iterations between checkpoints form one query plan, so they reuse the shuffles of the ratings.
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class Biases:
    """Fitted biases as ``(id, offset)`` tables. ``mean`` is ``None`` if there are no ratings."""

    mean: float | None
    movies: DataFrame
    users: DataFrame


def fit_biases(
    ratings: DataFrame, per_movie: DataFrame, iterations: int, damping: float
) -> Biases:
    """Fit movie and user biases by alternating updates, with user biases initially 0.

    Each bias is the sum of residuals after subtracting the other side's biases, divided by the
    rating count plus ``damping``, which shrinks biases based on few ratings towards 0.
    """
    if iterations < 1:
        raise ValueError(f"fitting takes at least one iteration, not {iterations}")
    global_mean = per_movie.agg(*merge_totals_exprs()).select(average()).first().average
    residuals = ratings.select(
        "userid",
        "movieid",
        (F.col("rating").cast("double") - global_mean).alias("residual"),
    )
    hot_movies = find_hot_keys(ratings, "movieid")
    hot_users = find_hot_keys(ratings, "userid")

    def refit(key: str, fixed_biases: DataFrame, hot_keys: HotKeys) -> DataFrame:
        residual_sum = F.sum(F.col("residual") - F.col("offset"))
        joined = salted_join(residuals, fixed_biases, hot_keys)
        return joined.groupBy(key).agg(
            (residual_sum / (F.count("*") + damping)).alias("offset")
        )

    rating_count = F.col("rating_count")
    centred_sum = F.col("rating_sum").cast("double") - rating_count * global_mean
    movie_biases = per_movie.select(
        "movieid", (centred_sum / (rating_count + damping)).alias("offset")
    )
    for iteration in range(1, iterations):
        movie_biases = refit(
            "movieid", refit("userid", movie_biases, hot_movies), hot_users
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations - 1:
            movie_biases = saved(movie_biases)
    return Biases(global_mean, movie_biases, refit("userid", movie_biases, hot_movies))


def compute_debiased_means(
    ratings: DataFrame, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Return each movie's raw ``average`` and its mean ``adjusted`` for user bias and sample size."""
    per_movie = saved(aggregate_movie_totals(ratings))
    biases = fit_biases(ratings, per_movie, iterations, damping)
    adjusted = (F.col("offset") + biases.mean).alias("adjusted")
    return per_movie.join(biases.movies, "movieid").select(
        "movieid", "rating_count", average(), adjusted
    )
