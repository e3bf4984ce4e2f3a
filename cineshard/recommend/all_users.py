"""Mean-similarity recommendations for all users, without a user-movie cross join.

With movies sorted by mean rating, a user's n ratings split them into n + 1 *unrated ranges*.
Within a range the prediction is a ratio of two linear functions, so it is monotonic. Both jobs
in this module operate on these ranges and therefore scale with the number of ratings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.model import MAX_RATING, MIN_RATING
from cineshard.operators.ordering import POSITION, add_row_numbers
from cineshard.operators.ranking import top_per_group
from cineshard.operators.running import with_running_totals
from cineshard.operators.sizing import fits_broadcast
from cineshard.operators.skew import find_hot_keys, salted_join
from cineshard.recommend.mean_similarity import (
    THRESHOLD,
    is_last_point,
    min_recommended_prediction,
    line,
    compute_movie_means,
    predict_rating,
    weighted_sum_and_total_weight,
    with_weight_totals,
)
from cineshard.reports.totals import average, aggregate_movie_totals
from cineshard.sources.scratch import saved

# Sweep events are sorted by (mean, movieid, side). These sentinel ids bound all real ids.
_FIRST_ID, _LAST_ID = -(2**63), 2**63 - 1
_BEFORE, _AT, _AFTER = -1, 0, 1


def recommend_for_all_users(
    ratings: DataFrame, top_n: int = 10, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each user's top ``(userid, place, movieid, prediction)`` rows above ``threshold``.

    A range's highest predictions are at one of its endpoints. The range with the k-th best
    endpoint contributes at most ``top_n - k + 1`` movies, so a small candidate set per user
    gives the exact result.
    """
    ranked_movies, num_movies = add_row_numbers(
        compute_movie_means(aggregate_movie_totals(ratings)), ["mean", "movieid"]
    )
    first_prediction = predict_rating(F.col("line"), F.col("first_mean"))
    last_prediction = predict_rating(F.col("line"), F.col("last_mean"))
    candidate_ranges = (
        _find_unrated_ranges(ratings, ranked_movies, num_movies)
        .withColumn("best", F.greatest(first_prediction, last_prediction))
        .filter(F.col("best") >= min_recommended_prediction(threshold))
        .withColumn("rises", F.col("best") == last_prediction)
        .select("userid", "first", "last", "line", "best", "rises")
    )
    top_ranges = top_per_group(
        candidate_ranges, "userid", [F.desc("best"), "first"], top_n, "gap_place"
    )
    if not fits_broadcast(ranked_movies):
        top_ranges = saved(top_ranges)

    max_offset = F.least(top_n - F.col("gap_place"), F.col("last") - F.col("first"))
    start = F.when(F.col("rises"), F.col("last") - max_offset).otherwise(F.col("first"))
    positions = top_ranges.withColumn(
        POSITION, F.explode(F.sequence(start, start + max_offset))
    )
    candidates = (
        salted_join(positions, ranked_movies, POSITION)
        .withColumn("prediction", predict_rating(F.col("line"), F.col("mean")))
        .filter(F.col("prediction") >= min_recommended_prediction(threshold))
    )
    top_movies = top_per_group(
        candidates, "userid", [F.desc("prediction"), "movieid"], top_n
    )
    return top_movies.select("userid", "place", "movieid", "prediction")


def compute_audience_sizes(
    ratings: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Count each rated movie's ``candidate_users`` and the ``audience`` it would be recommended to.

    Uses a sweep line. The recommended movies in an unrated range form one interval, which emits
    +1 at its start and -1 at its end. The running total of these deltas is the audience size.
    """
    movies = saved(
        aggregate_movie_totals(ratings).select(
            "movieid", "rating_count", average().alias("mean")
        )
    )
    deltas = _compute_boundary_deltas(
        ratings, movies.drop("rating_count"), min_recommended_prediction(threshold)
    )
    events = deltas.unionByName(
        movies.withColumn("side", F.lit(_AT)), allowMissingColumns=True
    )
    num_users = ratings.agg(F.count_distinct("userid")).scalar()
    order = ["mean", "movieid", "side"]
    return (
        with_running_totals(events.withColumn("all", F.lit(0)), "all", order, ["step"])
        .filter(F.col("side") == _AT)
        .select(
            "movieid",
            (num_users - F.col("rating_count")).alias("candidate_users"),
            F.col("step_before").alias("audience"),
        )
    )


def _find_unrated_ranges(
    ratings: DataFrame, ranked_movies: DataFrame, num_movies: int
) -> DataFrame:
    """Return each user's non-empty unrated ranges: endpoint positions, means and coefficients."""
    min_mean, max_mean = ranked_movies.agg(F.min("mean"), F.max("mean")).first()
    position = F.col(POSITION)
    with_neighbours = saved(
        ranked_movies.join(
            _shift_positions(ranked_movies, 1, "mean_below"), POSITION, "left"
        ).join(_shift_positions(ranked_movies, -1, "mean_above"), POSITION, "left")
    )
    points = with_weight_totals(
        salted_join(
            ratings.select("userid", "movieid", "rating"), with_neighbours, "movieid"
        ),
        find_hot_keys(ratings, "userid"),
        order=[POSITION],
        lags=[POSITION, "mean_above"],
    )
    range_before = _build_struct(
        first=F.coalesce(F.col("position_previous") + 1, F.lit(0)),
        last=position - 1,
        first_mean=F.coalesce("mean_above_previous", F.lit(min_mean)),
        last_mean=F.col("mean_below"),
        line=line(),
    )
    range_after = _build_struct(
        first=position + 1,
        last=F.lit(num_movies - 1),
        first_mean=F.col("mean_above"),
        last_mean=F.lit(max_mean),
        line=line(past_the_end=True),
    )
    return points.select(
        "userid", _build_adjacent_ranges(range_before, range_after)
    ).filter(F.col("first") <= F.col("last"))


def _compute_boundary_deltas(
    ratings: DataFrame, means: DataFrame, min_prediction: float
) -> DataFrame:
    """Return the net audience delta (``step``) at each boundary of a user's recommended interval."""
    points = with_weight_totals(
        salted_join(ratings.select("userid", "movieid", "rating"), means, "movieid"),
        find_hot_keys(ratings, "userid"),
        order=["mean", "movieid"],
        lags=["mean", "movieid"],
    )
    range_before = _build_struct(
        low=F.coalesce("mean_previous", F.lit(MIN_RATING)),
        low_id=F.col("movieid_previous"),
        high=F.col("mean"),
        high_id=F.col("movieid"),
        line=line(),
    )
    range_after = _build_struct(
        low=F.col("mean"),
        low_id=F.col("movieid"),
        high=F.lit(MAX_RATING),
        high_id=F.lit(None),
        line=line(past_the_end=True),
    )

    def compute_margin(mean_col: str) -> Column:
        """Return a margin that is positive for recommended movies and linear within a range."""
        weighted_sum, total_weight = weighted_sum_and_total_weight(
            F.col("line"), F.col(mean_col)
        )
        return F.when(
            total_weight > 0, weighted_sum - min_prediction * total_weight
        ).otherwise(0.0)

    low, high, low_margin, high_margin = map(
        F.col, ("low", "high", "at_low", "at_high")
    )
    zero_crossing = low + (high - low) * F.try_divide(
        low_margin, low_margin - high_margin
    )
    start_event = _build_struct(
        mean=F.when(low_margin > 0, low).otherwise(zero_crossing),
        movieid=F.when(
            low_margin > 0, F.coalesce("low_id", F.lit(_FIRST_ID))
        ).otherwise(_LAST_ID),
        side=F.when((low_margin > 0) & F.isnull("low_id"), _BEFORE).otherwise(_AFTER),
        step=F.lit(1),
    )
    end_event = _build_struct(
        mean=F.when(high_margin > 0, high).otherwise(zero_crossing),
        movieid=F.when(
            high_margin > 0, F.coalesce("high_id", F.lit(_LAST_ID))
        ).otherwise(_FIRST_ID),
        side=F.when((high_margin > 0) & F.isnull("high_id"), _AFTER).otherwise(_BEFORE),
        step=F.lit(-1),
    )
    return (
        points.select(_build_adjacent_ranges(range_before, range_after))
        .withColumns(
            {"at_low": compute_margin("low"), "at_high": compute_margin("high")}
        )
        .filter((low_margin > 0) | (high_margin > 0))
        .select(F.inline(F.array(start_event, end_event)))
        .groupBy("mean", "movieid", "side")
        .agg(F.sum("step").alias("step"))
    )


def _build_adjacent_ranges(range_before: Column, range_after: Column) -> Column:
    """Emit the ranges before and after a rated movie; the latter is null except for a user's last."""
    return F.inline(F.array(range_before, F.when(is_last_point(), range_after)))


def _shift_positions(
    ranked_movies: DataFrame, offset: int, output_col: str
) -> DataFrame:
    return ranked_movies.select(
        (F.col(POSITION) + offset).alias(POSITION), F.col("mean").alias(output_col)
    )


def _build_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
