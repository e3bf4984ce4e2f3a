"""Predicts a rating as the global mean plus learned movie and user biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.model import MAX_RATING, MIN_RATING
from cineshard.operators.skew import find_join_hot_keys, salted_join
from cineshard.recommend.biases import fit_biases
from cineshard.reports.totals import aggregate_movie_totals
from cineshard.sources.scratch import saved
from cineshard.sources.tables import Table


class RatingPredictor:
    """A model persisted as one table of biases, with the global mean as a table property."""

    def __init__(self, table: Table):
        self.table = table

    @classmethod
    def train(
        cls, ratings: DataFrame, table: Table, iterations: int = 3, damping: float = 2
    ) -> "RatingPredictor":
        """Fit the biases by regularised alternating least squares and overwrite ``table``."""
        biases = fit_biases(
            ratings, saved(aggregate_movie_totals(ratings)), iterations, damping
        )
        movie_biases = biases.movies.toDF("id", "offset").withColumn(
            "side", F.lit("movieid")
        )
        user_biases = biases.users.toDF("id", "offset").withColumn(
            "side", F.lit("userid")
        )
        mean = (MIN_RATING + MAX_RATING) / 2 if biases.mean is None else biases.mean
        table.replace(
            movie_biases.union(user_biases),
            partition_by="side",
            properties={"mean": mean},
        )
        return cls(table)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating range. Unseen users and movies have zero bias."""
        joined = pairs
        prediction = F.lit(self.table.properties()["mean"])
        for join_key in ("movieid", "userid"):
            bias_col = f"{join_key}_offset"
            biases = (
                self.table.read_partitions([join_key])
                .select("id", "offset")
                .toDF(join_key, bias_col)
            )
            joined = salted_join(
                joined, biases, find_join_hot_keys(pairs, biases, join_key), "left"
            )
            prediction += F.coalesce(bias_col, F.lit(0.0))
        clipped = F.least(F.greatest(prediction, F.lit(MIN_RATING)), F.lit(MAX_RATING))
        return joined.select(*pairs.columns, clipped.alias("prediction"))
