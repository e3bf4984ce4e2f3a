"""Item-based recommender that measures movie similarity by the difference in mean rating.

The similarity of two movies is ``1 - |difference of their means| / 5``. A user's prediction for a
movie is the similarity-weighted average of that user's ratings.

Predictions do not require pairwise similarities. With a user's movies sorted by mean, both the
weighted sum and the total weight are piecewise linear in the candidate's mean, and running totals
give each segment's coefficients. Any number of predictions therefore needs only one sort.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.functions.intervals import count_cuts_below
from cineshard.functions.numbers import number_array
from cineshard.model import HOLDOUT_START_TS, LIKE_THRESHOLD, MAX_RATING
from cineshard.operators.pairs import tiled_cross_join
from cineshard.operators.running import with_running_totals
from cineshard.operators.skew import HotKeys, find_hot_keys, salted_join
from cineshard.reports.totals import average, aggregate_movie_totals
from cineshard.sources.scratch import saved

THRESHOLD = float(LIKE_THRESHOLD)
# For a user with at most this many ratings, running totals are inlined into the plan as literals.
MAX_INLINED_RATINGS = 10_000

_RATING_KEY = ["userid", "movieid"]
_WEIGHT_COLUMNS = ("ones", "means", "ratings", "rated_means")


def compute_movie_means(per_movie: DataFrame) -> DataFrame:
    """Compute ``(movieid, mean)`` from per-movie totals."""
    return per_movie.select("movieid", average().alias("mean"))


def min_recommended_prediction(threshold: float = THRESHOLD) -> float:
    """Return the smallest prediction that exceeds ``threshold`` when rounded to nine decimals.

    Rounding prevents floating-point error from pushing a prediction at the threshold above it.
    """
    return threshold + 0.5e-9


def with_weight_totals(
    points: DataFrame,
    user_key: str | HotKeys,
    order: Sequence[str],
    lags: Sequence[str] = (),
) -> DataFrame:
    """Sort each user's ``points`` by ``mean`` and add the running totals required by ``line``.

    Points with a null ``rating`` are prediction targets and have no weight.
    """
    rating = F.col("rating").cast("double")
    indicator = F.when(rating.isNotNull(), 1.0)
    weights = dict(
        zip(
            _WEIGHT_COLUMNS,
            (indicator, indicator * F.col("mean"), rating, rating * F.col("mean")),
        )
    )
    return with_running_totals(
        points.withColumns(weights), user_key, order, _WEIGHT_COLUMNS, lags
    )


def is_last_point() -> Column:
    """Return whether this rated movie is the user's last in sort order."""
    return F.col("ones_before") + 1 == F.col("ones_total")


def line(past_the_end: bool = False) -> Column:
    """Return the prediction coefficients just before a point, or after the user's last point."""
    suffix = "total" if past_the_end else "before"

    def build_coefficients(
        weight_col: str, moment_col: str, prefix: str
    ) -> list[Column]:
        weight_total = F.col(f"{weight_col}_total")
        moment_total = F.col(f"{moment_col}_total")
        return [
            (
                MAX_RATING * weight_total
                - moment_total
                + 2 * F.col(f"{moment_col}_{suffix}")
            ).alias(f"{prefix}_at_0"),
            (weight_total - 2 * F.col(f"{weight_col}_{suffix}")).alias(
                f"{prefix}_slope"
            ),
        ]

    return F.struct(
        *build_coefficients("ratings", "rated_means", "sum"),
        *build_coefficients("ones", "means", "weight"),
    )


def weighted_sum_and_total_weight(
    coefficients: Column, mean: Column
) -> tuple[Column, Column]:
    """Return the weighted sum of the user's ratings and the total weight, both scaled by five."""
    return (
        coefficients["sum_at_0"] + coefficients["sum_slope"] * mean,
        coefficients["weight_at_0"] + coefficients["weight_slope"] * mean,
    )


def predict_rating(coefficients: Column, mean: Column) -> Column:
    """Return the predicted rating for a movie with this mean, or null if all weights are 0."""
    return F.try_divide(*weighted_sum_and_total_weight(coefficients, mean))


def compute_similarities(
    means: DataFrame, user_ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``(m1, m2, s, rating, title)`` for each unrated movie m1 and rated movie m2 of a user.

    ``user_ratings`` holds one user's ``(movieid, rating)``. The result explains that user's
    predictions; no other job depends on it.
    """
    unrated = means.join(user_ratings, "movieid", "left_anti").join(movies, "movieid")
    pairs = tiled_cross_join(
        unrated.select(
            F.col("movieid").alias("m1"), F.col("mean").alias("mean1"), "title"
        ),
        user_ratings.join(means, "movieid", "left").select(
            F.col("movieid").alias("m2"), "mean", "rating"
        ),
    )
    similarity = 1 - F.abs(F.col("mean1") - F.col("mean")) / MAX_RATING
    return pairs.select("m1", "m2", similarity.alias("s"), "rating", "title")


def recommendations(
    means: DataFrame,
    user_ratings: DataFrame,
    movies: DataFrame,
    threshold: float = THRESHOLD,
    max_inlined_ratings: int = MAX_INLINED_RATINGS,
) -> DataFrame:
    """Return ``(movieid, title, prediction)`` for a user's unrated movies above ``threshold``.

    ``user_ratings`` holds one user's ``(movieid, rating)``; if it is empty, so is the result. Up
    to ``max_inlined_ratings`` ratings are sorted on the driver, and each candidate looks up its
    position among them. Larger inputs are sorted with the candidates, giving the same predictions.
    """
    points = saved(means.join(user_ratings, "movieid", "left"))
    rated_points = (
        points.select("mean", F.col("rating").cast("double"))
        .dropna()
        .take(max_inlined_ratings + 1)
    )
    if len(rated_points) <= max_inlined_ratings:
        with_totals = _with_inlined_totals(points, sorted(rated_points))
    else:
        with_totals = with_weight_totals(
            points.withColumn("user", F.lit(0)), "user", ["mean"]
        )
    return (
        with_totals.filter(F.isnull("rating"))
        .select("movieid", predict_rating(line(), F.col("mean")).alias("prediction"))
        .filter(F.col("prediction") >= min_recommended_prediction(threshold))
        .join(movies, "movieid")
        .select("movieid", "title", "prediction")
    )


def score_rows(df: DataFrame, ratings: DataFrame, means: DataFrame) -> DataFrame:
    """Return rows whose user has not rated the movie, adding ``prediction`` and ``recommended``.

    Only the ratings of the users in ``df`` are sorted, and each distinct pair is scored once.
    """
    pairs = df.select(*_RATING_KEY).dropna().distinct()
    users = pairs.select("userid").distinct()
    history = salted_join(
        ratings.select(*_RATING_KEY, "rating"), users, "userid", "left_semi"
    )
    pairs_with_history = saved(pairs.join(history, _RATING_KEY, "full"))
    points = salted_join(pairs_with_history, means, "movieid")
    predictions = (
        with_weight_totals(
            points, find_hot_keys(pairs_with_history, "userid"), ["mean"]
        )
        .filter(F.isnull("rating"))
        .select(*_RATING_KEY, predict_rating(line(), F.col("mean")).alias("prediction"))
        .dropna()
    )
    is_recommended = (F.col("prediction") >= min_recommended_prediction()).alias(
        "recommended"
    )
    return salted_join(df, predictions, _RATING_KEY).select(
        *df.columns, "prediction", is_recommended
    )


def evaluate_holdout(
    ratings: DataFrame, holdout_start_ts: int = HOLDOUT_START_TS
) -> DataFrame:
    """Train on ratings before ``holdout_start_ts`` and return one row of metrics for the rest."""
    is_train = F.col("ts") < holdout_start_ts
    means = compute_movie_means(aggregate_movie_totals(ratings.filter(is_train)))
    points = salted_join(ratings, means, "movieid", "left").select(
        "userid",
        "mean",
        F.when(is_train, F.col("rating")).alias("rating"),
        F.when(~is_train, F.col("rating").cast("double")).alias("truth"),
    )
    test_predictions = (
        with_weight_totals(points, find_hot_keys(ratings, "userid"), ["mean"])
        .filter(F.col("truth").isNotNull())
        .select("truth", predict_rating(line(), F.col("mean")).alias("prediction"))
    )
    error = F.col("prediction") - F.col("truth")
    is_recommended = F.col("prediction") >= min_recommended_prediction()
    return test_predictions.agg(
        F.count("*").alias("test_count"),
        F.count("prediction").alias("predicted_count"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.count_if(is_recommended).alias("recommended_count"),
        F.count_if(is_recommended & (F.col("truth") > LIKE_THRESHOLD)).alias(
            "hit_count"
        ),
    )


def _with_inlined_totals(
    points: DataFrame, rated_points: Sequence[tuple[float, float]]
) -> DataFrame:
    """Inline the ``with_weight_totals`` totals for one user's ascending ``(mean, rating)`` pairs."""
    weights = [(1.0, mean, rating, rating * mean) for mean, rating in rated_points]
    totals = {}
    for index, name in enumerate(_WEIGHT_COLUMNS):
        prefix_sums = list(accumulate((row[index] for row in weights), initial=0.0))
        totals[f"{name}_before"] = F.get(number_array(prefix_sums), F.col("passed"))
        totals[f"{name}_total"] = F.lit(prefix_sums[-1])
    # Wrap in a generator so it is evaluated once, even if later filters and projections reuse it.
    num_preceding = F.explode(
        F.array(count_cuts_below(F.col("mean"), [mean for mean, _ in rated_points]))
    )
    return points.withColumn("passed", num_preceding).withColumns(totals)
