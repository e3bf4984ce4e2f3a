"""A naive Bayes classifier that labels movies from their user-assigned tags."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.operators.skew import salted_join
from cineshard.sources.scratch import saved
from cineshard.sources.tables import Table


def tag_features(tags: DataFrame) -> DataFrame:
    """Return ``(movieid, tagid, strength)``, where strength is the log-scaled tag frequency."""
    return tags.groupBy("movieid", "tagid").agg(
        (1 + F.log(F.count("*"))).alias("strength")
    )


class TagClassifier:
    """A model persisted as one ``evidence`` row per tag, so it scales to any vocabulary size."""

    def __init__(self, table: Table):
        self.table = table

    @classmethod
    def train(
        cls,
        features: DataFrame,
        labels: DataFrame,
        table: Table,
        smoothing: float = 4.0,
    ) -> "TagClassifier":
        """Train on the ``(movieid, label)`` rows in ``labels`` and overwrite ``table``.

        A tag's ``evidence`` is its log-likelihood ratio between the positive and negative classes.
        ``smoothing`` is a pseudocount added to every tag, split in proportion to the class totals.
        """
        labelled = salted_join(features, labels, "movieid")
        tag_totals = saved(
            labelled.groupBy("tagid").agg(
                F.sum(F.when(F.col("label"), F.col("strength")).otherwise(0.0)).alias(
                    "yes"
                ),
                F.sum(F.when(~F.col("label"), F.col("strength")).otherwise(0.0)).alias(
                    "no"
                ),
            )
        )
        pos_total, neg_total = (
            1 + (total or 0)
            for total in tag_totals.agg(F.sum("yes"), F.sum("no")).first()
        )
        smoothing_term = smoothing / (pos_total + neg_total)
        log_ratio = F.log(
            (F.col("yes") / pos_total + smoothing_term)
            / (F.col("no") / neg_total + smoothing_term)
        )
        pos_count, neg_count = labels.agg(
            F.count_if("label"), F.count_if(~F.col("label"))
        ).first()
        prior = math.log((pos_count + 1) / (neg_count + 1))
        weights = tag_totals.select("tagid", log_ratio.alias("evidence"))
        table.replace(weights, properties={"prior": prior})
        return cls(table)

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``(movieid, score)`` for every movie in ``features``, with scores between 0 and 1.

        A movie's tags are highly correlated, so their summed evidence is divided by the square root
        of their total strength. This keeps the scores of heavily tagged movies from saturating.
        """
        evidence = F.sum(F.col("strength") * F.coalesce("evidence", F.lit(0.0)))
        log_odds = self.table.properties()["prior"] + evidence / F.sqrt(
            F.sum("strength")
        )
        with_weights = salted_join(features, self.table.read(), "tagid", "left")
        return with_weights.groupBy("movieid").agg(
            (1 / (1 + F.exp(-log_odds))).alias("score")
        )
