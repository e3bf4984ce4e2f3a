"""Runs the ten standard reports on the movie model and writes the results to twelve tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.plans.runs import create_run_batch
from cineshard.recommend.mean_similarity import (
    compute_movie_means,
    recommendations,
    compute_similarities,
)
from cineshard.reports import genres, titles
from cineshard.reports.totals import aggregate_movie_totals
from cineshard.reports.users import resolve_userid, get_user_ratings
from cineshard.session import run_concurrently
from cineshard.sources.datasets import TableProvider
from cineshard.sources.literals import literal_frame
from cineshard.sources.scratch import saved, scratch_scope
from cineshard.sources.warehouse import Warehouse

# Maps each report table to its measure column, or None if it has no measure.
MEASURE_COLUMNS = {
    "query1": "moviecount",
    "query2": "rating",
    "temp1": "countofratings",
    "query3": "countofratings",
    "query4": None,
    "query5": "average",
    "query6": "average",
    "query7": "average",
    "query8": "average",
    "query9": "rating",
    "similarity": "s",
    "recommendation": None,
}


def store_report_tables(
    model: TableProvider,
    output: Warehouse,
    userid: int | None = None,
    run: str | None = None,
) -> None:
    """Overwrite the twelve report tables in ``output``. The last three are specific to one user.

    ``userid`` defaults to the user whose mean rating is closest to 3.9. Ratings are aggregated
    per movie once and filtered for the user once, and all tables are written concurrently from
    those two results.
    """
    batch = create_run_batch(run)
    ratings = model["ratings"]
    movies = model["movies"]

    def compute_totals() -> tuple[DataFrame, DataFrame]:
        movie_totals = saved(aggregate_movie_totals(ratings))
        return movie_totals, saved(titles.aggregate_title_totals(movie_totals, movies))

    def load_user_ratings() -> DataFrame:
        return saved(get_user_ratings(ratings, resolve_userid(ratings, userid)))

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> None:
        table = output.table(name)
        if not table.holds(batch):
            table.replace(build_report(), batch)

    with scratch_scope(output.spark):
        (movie_totals, title_totals), user_ratings = run_concurrently(
            output.spark, [compute_totals, load_user_ratings]
        )
        movie_means = compute_movie_means(movie_totals)
        compute_genre_mean = partial(genres.mean_rating_in, movie_totals, model)
        report_builders = {
            "query1": lambda: genres.count_movies_per_genre(model),
            "query2": lambda: genres.genre_means(movie_totals, model),
            "temp1": lambda: titles.title_counts(title_totals),
            "query3": lambda: titles.title_counts(
                title_totals, titles.FREQUENT_MIN_RATINGS
            ),
            "query4": lambda: genres.get_movies_in_genre(model, "Comedy"),
            "query5": lambda: titles.compute_title_means(title_totals),
            "query6": lambda: compute_genre_mean(["Comedy"]),
            "query7": lambda: compute_genre_mean(["Comedy", "Romance"]),
            "query8": lambda: compute_genre_mean(["Romance"], none_of=["Comedy"]),
            "query9": lambda: user_ratings,
            "similarity": lambda: compute_similarities(
                movie_means, user_ratings, movies
            ),
            "recommendation": lambda: recommendations(
                movie_means, user_ratings, movies
            ).select("title"),
        }
        run_concurrently(
            output.spark,
            [partial(write_report, *item) for item in report_builders.items()],
        )


def summarise_report_tables(output: Warehouse) -> DataFrame:
    """Return each report table's ``row_count`` and the ``total`` of its measure column."""

    def select_measure(name: str, measure_col: str | None) -> DataFrame:
        value = F.lit(None) if measure_col is None else F.col(measure_col)
        return output[name].select(F.lit(name), F.lit(1), value.cast("double"))

    placeholder_rows = [(name, 0, None) for name in MEASURE_COLUMNS]
    placeholder_df = literal_frame(
        output.spark, placeholder_rows, "table_name string, rows int, value double"
    )
    return (
        reduce(
            DataFrame.union,
            (select_measure(*item) for item in MEASURE_COLUMNS.items()),
            placeholder_df,
        )
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"), F.sum("value").alias("total"))
    )
