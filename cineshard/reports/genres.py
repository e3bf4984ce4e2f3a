"""Reports by genre. Names are matched exactly, and multiple genre ids may share a name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cineshard.functions.numbers import (
    high_precision_ratio,
    is_finite,
    mean_from_totals,
)
from cineshard.functions.times import utc_date
from cineshard.operators.ranking import top_per_group
from cineshard.operators.skew import salted_join
from cineshard.reports.totals import (
    average,
    aggregate_movie_totals,
    merge_totals_exprs,
    aggregate_rating_totals,
)
from cineshard.sources.datasets import TableProvider

# Valid rating timestamps in seconds: after the Unix epoch and before the year 2100.
_VALID_TS_RANGE = (1, 4_102_444_799)
# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def get_genre_links(model: TableProvider) -> DataFrame:
    """Return ``(movieid, name)`` per movie-genre link, with duplicates for same-named genres."""
    return salted_join(model["hasagenre"], model["genres"], "genreid").select(
        "movieid", "name"
    )


def get_distinct_genre_links(model: TableProvider) -> DataFrame:
    """Like ``get_genre_links``, but with links deduplicated by movie and genre id.

    The links are partitioned by movie, so joining on ``movieid`` does not shuffle them again.
    """
    links = model["hasagenre"].repartition("movieid").distinct()
    return get_genre_links({"hasagenre": links, "genres": model["genres"]})


def get_genre_memberships(model: TableProvider) -> DataFrame:
    """Return the distinct ``(movieid, name)`` pairs of movies and genre names."""
    return get_genre_links(model).repartition("movieid").distinct()


def genre_names(model: TableProvider) -> DataFrame:
    """Return one row per linked movie with its distinct ``genre_names`` in ascending order."""
    names = F.sort_array(F.collect_set("name")).alias("genre_names")
    return get_genre_links(model).groupBy("movieid").agg(names)


def count_movies_per_genre(model: TableProvider) -> DataFrame:
    """Return ``(name, moviecount)`` per genre id with movies; same-named genres are not merged."""
    counts = model["hasagenre"].groupBy("genreid").agg(F.count("*").alias("moviecount"))
    return counts.join(model["genres"], "genreid").select("name", "moviecount")


def aggregate_genre_totals(per_movie: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate per-movie totals by genre name, counting a rating once per match in ``links``."""
    return per_movie.join(links, "movieid").groupBy("name").agg(*merge_totals_exprs())


def genre_means(per_movie: DataFrame, model: TableProvider) -> DataFrame:
    """Return ``(name, rating)`` with the mean of all individual ratings per genre name."""
    genre_totals = aggregate_genre_totals(per_movie, get_distinct_genre_links(model))
    return genre_totals.select("name", average().alias("rating"))


def filter_by_genres(
    movies: DataFrame,
    model: TableProvider,
    all_of: Sequence[str],
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Filter per-movie rows to those with every genre in ``all_of`` and none in ``none_of``."""

    def get_links_for_genre(name: str) -> DataFrame:
        matching_genres = model["genres"].filter(F.col("name") == name)
        return salted_join(model["hasagenre"], matching_genres, "genreid", "left_semi")

    for names, join_type in ((all_of, "left_semi"), (none_of, "left_anti")):
        for name in names:
            movies = movies.join(get_links_for_genre(name), "movieid", join_type)
    return movies


def get_movies_in_genre(model: TableProvider, name: str) -> DataFrame:
    """Return ``(movieid, title)`` for each movie in the genre, including unrated movies."""
    return filter_by_genres(model["movies"], model, [name])


def mean_rating_in(
    per_movie: DataFrame,
    model: TableProvider,
    all_of: Sequence[str],
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Return one row with the ``average`` of all ratings of matching movies, or null if none."""
    matching_movies = filter_by_genres(per_movie, model, all_of, none_of)
    return matching_movies.agg(*merge_totals_exprs()).select(average())


def compute_genre_pair_means(model: TableProvider) -> DataFrame:
    """Aggregate ratings per ordered pair of genre names, for movies in both and in the first only.

    Movies are pre-aggregated by their set of genre names, so pairs are generated once per genre
    combination rather than per movie or rating. A zero-count row containing all names is added so
    that pairs with no movies in common still appear in the output.
    """
    all_names = model["genres"].agg(F.collect_set("name").alias("genre_names"))
    combinations = (
        aggregate_movie_totals(model["ratings"])
        .join(genre_names(model), "movieid")
        .groupBy("genre_names")
        .agg(*merge_totals_exprs())
        .union(all_names.select("genre_names", F.lit(0), F.lit(0)))
    )
    pair_totals = (
        combinations.withColumn("name_a", F.explode("genre_names"))
        .withColumn("name_b", F.explode("genre_names"))
        .groupBy("name_a", "name_b")
        .agg(*merge_totals_exprs())
    )
    is_self_pair = F.col("name_a") == F.col("name_b")

    def compute_exclusive_total(total_col: str) -> Column:
        """Subtract the pair's total from the first genre's overall total, read from its self-pair."""
        return F.max(F.when(is_self_pair, F.col(total_col))).over(
            Window.partitionBy("name_a")
        ) - F.col(total_col)

    return pair_totals.select(
        "name_a",
        "name_b",
        F.col("rating_count").alias("both_count"),
        average().alias("both_average"),
        compute_exclusive_total("rating_count").alias("only_count"),
        mean_from_totals(
            compute_exclusive_total("rating_sum"),
            compute_exclusive_total("rating_count"),
        ).alias("only_average"),
    ).filter(~is_self_pair)


def rank_movies_per_genre(
    model: TableProvider, top_n: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return the top movies per genre name, ranked by exact mean, then rating count, then id."""
    eligible = aggregate_movie_totals(model["ratings"]).filter(
        F.col("rating_count") >= min_ratings
    )
    eligible = eligible.withColumn(
        "mean", high_precision_ratio(F.col("rating_sum"), F.col("rating_count"))
    )
    order = [F.desc("mean"), F.desc("rating_count"), "movieid"]
    return (
        top_per_group(
            eligible.join(get_genre_memberships(model), "movieid"), "name", order, top_n
        )
        .join(model["movies"], "movieid")
        .select("name", "place", "movieid", "title", "rating_count", average())
    )


def compute_monthly_means(model: TableProvider) -> DataFrame:
    """Return the rating count, mean and cumulative mean per genre name and UTC month.

    Ratings with out-of-range timestamps are excluded, so each name has at most 1,560 months.
    """
    valid_ratings = model["ratings"].filter(F.col("ts").between(*_VALID_TS_RANGE))
    month = F.trunc(utc_date(F.col("ts")), "month").alias("month_start")
    window = Window.partitionBy("name").orderBy("month_start")
    running_mean = mean_from_totals(
        F.sum("rating_sum").over(window), F.sum("rating_count").over(window)
    )
    return (
        aggregate_rating_totals(valid_ratings, "movieid", month)
        .join(get_genre_memberships(model), "movieid")
        .groupBy("name", "month_start")
        .agg(*merge_totals_exprs())
        .select(
            "name",
            "month_start",
            "rating_count",
            average(),
            running_mean.alias("running_average"),
        )
    )


def aggregate_movie_revenue(boxoffice: DataFrame) -> DataFrame:
    """Sum the finite ``collection`` amounts per movie after deduplicating rows."""
    valid_revenue = boxoffice.filter(
        F.col("movieid").isNotNull() & is_finite(F.col("collection"))
    )
    return (
        valid_revenue.distinct()
        .groupBy("movieid")
        .agg(F.sum("collection").alias("collection"))
    )


def aggregate_revenue_and_ratings(
    model: TableProvider, boxoffice: DataFrame
) -> DataFrame:
    """Aggregate revenue and ratings per genre name, for movies with reported revenue."""
    return (
        aggregate_movie_revenue(boxoffice)
        .join(aggregate_movie_totals(model["ratings"]), "movieid", "left")
        .join(get_genre_memberships(model), "movieid")
        .groupBy("name")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("collection").alias("collection"),
            *merge_totals_exprs(),
        )
        .fillna(0, "rating_count")
        .select("name", "movie_count", "collection", "rating_count", average())
    )


def estimate_distinct_raters(model: TableProvider, feed: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre name and origin: ``stored``, ``feed`` or ``either``.

    Each task builds one fixed-size HyperLogLog sketch per name and origin. The ``either`` estimate
    is the union of both origins' sketches, so it needs no extra pass over the data.
    """
    stored = model["ratings"].select(
        "userid", "movieid", F.lit("stored").alias("origin")
    )
    all_ratings = stored.union(feed.select("userid", "movieid", F.lit("feed"))).dropna()
    sketches = (
        salted_join(all_ratings, get_genre_links(model), "movieid")
        .groupBy("name", "origin")
        .agg(F.hll_sketch_agg("userid", _SKETCH_BITS).alias("sketch"))
    )
    return (
        sketches.withColumn("origin", F.explode(F.array("origin", F.lit("either"))))
        .groupBy("name", "origin")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("raters"))
    )
