"""Writes the title report tables and publishes them so they can be queried by name."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.reports import titles
from cineshard.reports.totals import aggregate_movie_totals
from cineshard.session import run_concurrently
from cineshard.sources.scratch import saved, scratch_scope
from cineshard.sources.views import publish_tables
from cineshard.sources.warehouse import Warehouse

FREQUENT_TITLE_MEANS_SQL = (
    "SELECT title, countofratings, average FROM query3 JOIN query5 USING (title)"
)


def publish_title_tables(
    ratings: DataFrame, movies: DataFrame, output: Warehouse
) -> None:
    """Overwrite and publish ``temp1`` (counts), ``query3`` (frequent titles), ``query5`` (means)."""

    def write_and_publish(name: str, df: DataFrame) -> None:
        output.table(name).replace(df)
        publish_tables(output, [name])

    with scratch_scope(output.spark):
        title_totals = saved(
            titles.aggregate_title_totals(aggregate_movie_totals(ratings), movies)
        )
        reports = {
            "temp1": titles.title_counts(title_totals),
            "query5": titles.compute_title_means(title_totals),
        }
        run_concurrently(
            output.spark,
            [partial(write_and_publish, *item) for item in reports.items()],
        )
    counts = output.spark.table("temp1")
    write_and_publish(
        "query3", counts.filter(F.col("countofratings") >= titles.FREQUENT_MIN_RATINGS)
    )
