"""Recommendation queries over a dataset's movie model.

Single-user jobs take a ``userid``. They default to the user whose mean rating is closest to 3.9,
the most borderline case for the recommendation threshold.
"""

from pyspark.sql import DataFrame, SparkSession

from cineshard.recommend import mean_similarity
from cineshard.recommend.all_users import (
    compute_audience_sizes,
    recommend_for_all_users,
)
from cineshard.recommend.audiences import find_similar_audiences
from cineshard.recommend.biases import compute_debiased_means
from cineshard.recommend.graph import find_movie_components, compute_random_walk_scores
from cineshard.reports.totals import aggregate_movie_totals
from cineshard.reports.users import resolve_userid, get_user_ratings
from cineshard.sources.datasets import Dataset
from cineshard.sources.scratch import scratch_scope
from cineshard.sources.warehouse import Warehouse


def recommend(
    spark: SparkSession,
    data_dir: str,
    userid: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store and return a user's unrated movies with a predicted rating above 3.9."""
    with scratch_scope(spark):
        recommendations = mean_similarity.recommendations(
            *_one_user(Dataset(spark, data_dir), userid)
        )
        return Warehouse.at(spark, output_dir).store(
            "recommendation", recommendations, "replace"
        )


def item_similarity(
    spark: SparkSession, data_dir: str, userid: int | None = None
) -> DataFrame:
    """Return the pairwise mean-rating similarity between a user's unrated and rated movies."""
    return mean_similarity.compute_similarities(
        *_one_user(Dataset(spark, data_dir), userid)
    )


def recommend_top_all_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the top ten recommendations for each user."""
    with scratch_scope(spark):
        recommendations = recommend_for_all_users(Dataset(spark, data_dir)["ratings"])
        return Warehouse.at(spark, output_dir).store(
            "recommendations", recommendations, "replace"
        )


def recommendation_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users each rated movie would be recommended to."""
    return compute_audience_sizes(Dataset(spark, data_dir)["ratings"])


def evaluate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error and hit metrics for ratings from 2024 onwards, training on earlier ratings."""
    return mean_similarity.evaluate_holdout(Dataset(spark, data_dir)["ratings"])


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie pairs with at least ten raters each and a Jaccard similarity of at least 0.5."""
    return find_similar_audiences(Dataset(spark, data_dir)["ratings"])


def debiased_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean movie ratings adjusted for user bias and small sample sizes."""
    return compute_debiased_means(Dataset(spark, data_dir)["ratings"])


def random_walk_recommend(
    spark: SparkSession, data_dir: str, userid: int | None = None
) -> DataFrame:
    """Score a user's unrated movies using a random walk with restart on the graph of likes."""
    ratings = Dataset(spark, data_dir)["ratings"]
    return compute_random_walk_scores(ratings, resolve_userid(ratings, userid))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the user-movie rating graph."""
    return find_movie_components(Dataset(spark, data_dir)["ratings"])


def _one_user(
    dataset: Dataset, userid: int | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    ratings = dataset["ratings"]
    means = mean_similarity.compute_movie_means(aggregate_movie_totals(ratings))
    return (
        means,
        get_user_ratings(ratings, resolve_userid(ratings, userid)),
        dataset["movies"],
    )
