"""Denormalized movie catalog with one row per movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.reports.genres import genre_names
from cineshard.reports.tags import get_top_tags
from cineshard.reports.totals import average, aggregate_movie_totals
from cineshard.sources.datasets import TableProvider


def catalog(model: TableProvider) -> DataFrame:
    """Return every movie with its genre names, rating stats and top tags. Arrays are never null.

    Each input is pre-aggregated to one row per movie, so the joins share the same partitioning.
    """
    return (
        model["movies"]
        .join(genre_names(model), "movieid", "left")
        .join(aggregate_movie_totals(model["ratings"]), "movieid", "left")
        .join(get_top_tags(model), "movieid", "left")
        .fillna(0, "rating_count")
        .select(
            "movieid",
            "title",
            _coalesce_to_empty_array("genre_names"),
            "rating_count",
            average(),
            _coalesce_to_empty_array("top_tags"),
        )
    )


def _coalesce_to_empty_array(col_name: str) -> Column:
    return F.coalesce(col_name, F.array().cast("array<string>")).alias(col_name)
