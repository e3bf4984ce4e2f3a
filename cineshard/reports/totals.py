"""Rating counts and sums: the mergeable partial aggregates used to compute every mean."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.functions.numbers import mean_from_totals, rating_sum


def aggregate_rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``rating_count`` and the exact ``rating_sum`` by ``keys``."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("rating_count"), rating_sum().alias("rating_sum")
    )


def aggregate_movie_totals(ratings: DataFrame) -> DataFrame:
    return aggregate_rating_totals(ratings, "movieid")


def merge_totals_exprs() -> list[Column]:
    """Return aggregate expressions that roll partial totals up into group totals."""
    return [F.sum(name).alias(name) for name in ("rating_count", "rating_sum")]


def average() -> Column:
    """Return an expression for the mean rating, from ``rating_sum`` and ``rating_count``."""
    return mean_from_totals("rating_sum", "rating_count").alias("average")
