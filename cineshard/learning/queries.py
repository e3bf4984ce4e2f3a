"""Jobs that train a model on part of a dataset and also apply it to the rest.

The models are stored in ``output_dir``, or in scratch space if none is given.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.learning.hit_rates import hit_rates
from cineshard.learning.rating_predictor import RatingPredictor
from cineshard.learning.tag_classifier import TagClassifier, tag_features
from cineshard.learning.takings_model import TakingsModel, movie_features
from cineshard.learning.taste_segments import segment_users
from cineshard.model import HOLDOUT_START_TS
from cineshard.operators.sizing import estimate_partitions_for_memory
from cineshard.operators.skew import salted_join
from cineshard.reports.genres import get_genre_links, aggregate_movie_revenue
from cineshard.session import run_concurrently
from cineshard.sources.datasets import Dataset
from cineshard.sources.scratch import saved, scratch_scope
from cineshard.sources.warehouse import Warehouse

# Hold out one in every N labelled movies from training, selected by id.
_HOLDOUT_EVERY = 5
# Smaller totals are corrections and placeholders, not real revenue.
_MIN_TAKINGS = 10
# Number of recommendations evaluated per user.
_TOP_K = 10


def learn_rating_predictor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the ratings before 2024 and add a prediction to each later rating."""
    ratings = Dataset(spark, data_dir)["ratings"]
    is_train = F.col("ts") < HOLDOUT_START_TS
    table = Warehouse.at(spark, output_dir).table("rating_offsets")
    model = RatingPredictor.train(ratings.filter(is_train), table)
    return model.predict(ratings.filter(~is_train).drop("ts"))


def cluster_users_by_taste(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users with at least ten ratings into six segments, with distances to the centroid."""
    centroids = Warehouse.at(spark, output_dir).table("taste_segments")
    return segment_users(Dataset(spark, data_dir), centroids)


def predict_genre_from_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score how likely each tagged movie is to be a comedy, including movies with no genre yet."""
    dataset = Dataset(spark, data_dir)
    is_comedy = F.bool_or(F.col("name") == "Comedy").alias("label")
    features, labels = run_concurrently(
        spark,
        [
            lambda: saved(tag_features(dataset["tags"])),
            lambda: saved(get_genre_links(dataset).groupBy("movieid").agg(is_comedy)),
        ],
    )
    table = Warehouse.at(spark, output_dir).table("comedy_tags")
    model = TagClassifier.train(
        features, labels.filter(_assign_split("label") == "train"), table
    )
    scored = model.score(features).join(labels, "movieid", "left")
    return scored.select(
        "movieid", _assign_split("label"), F.col("label").alias("is_comedy"), "score"
    )


def predict_box_office(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict log revenue for every movie, including movies with no reported revenue."""
    dataset = Dataset(spark, data_dir)
    label_col = "log_collection"
    revenue = aggregate_movie_revenue(dataset["boxoffice"]).filter(
        F.col("collection") >= _MIN_TAKINGS
    )
    movies = saved(
        movie_features(dataset)
        .join(
            revenue.select("movieid", F.log("collection").alias(label_col)),
            "movieid",
            "left",
        )
        .select("movieid", _assign_split(label_col), label_col, "features")
    )
    table = Warehouse.at(spark, output_dir).table("takings_weights")
    return TakingsModel.train(
        movies.filter(F.col("split") == "train"), label_col, table
    ).predict(movies)


def _assign_split(label_col: str) -> Column:
    """Assign each movie to ``unlabelled``, ``test`` or ``train``. All three splits are scored."""
    is_holdout = F.col("movieid") % _HOLDOUT_EVERY == 0
    split = (
        F.when(F.isnull(label_col), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return split.alias("split")
