"""Entry points that run a streaming job over all available input and return its final table.

Pass an ``output_dir`` to persist the tables and checkpoint. A later call with the same folder then
reads only the files that have arrived since.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.fragments.lookups import RANGE_TABLE, ROUND_ROBIN_TABLE
from cineshard.loading.ratings import quarantine_table_name
from cineshard.sources.datasets import Dataset
from cineshard.sources.rating_files import RATING_COLUMNS
from cineshard.sources.warehouse import Warehouse
from cineshard.streaming import inserts, recommenders, reports


def stream_range_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming ratings into range fragments and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    stream_df = dataset.stream("movierating").select("seq", *RATING_COLUMNS)
    inserts.start_range_inserts(stream_df, warehouse).awaitTermination()
    return warehouse[RANGE_TABLE]


def stream_round_robin_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming ratings into round-robin fragments and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    stream_df = dataset.stream("movierating").select("seq", *RATING_COLUMNS)
    inserts.start_round_robin_inserts(stream_df, warehouse).awaitTermination()
    return warehouse[ROUND_ROBIN_TABLE]


def stream_genre_avg_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the count and mean of incoming ratings per genre name."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    reports.start_genre_means(
        dataset.stream("movierating"), dataset, warehouse
    ).awaitTermination()
    report_df = reports.genre_report(warehouse).read()
    return report_df.select("name", "rating_count", F.col("average").alias("rating"))


def stream_frequently_rated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the titles with at least ten ratings in the stream, and their counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    stream_df = dataset.stream("movierating")
    reports.start_frequent_titles(
        stream_df, dataset["movies"], warehouse
    ).awaitTermination()
    return reports.frequent_titles(warehouse).read()


def stream_daily_movie_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each movie's daily rating count and mean, excluding ratings over a week late."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    reports.start_daily_means(
        dataset.stream("movierating"), warehouse
    ).awaitTermination()
    return reports.daily_report(warehouse).read().drop("rating_sum")


def stream_score_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the recommender's predictions for the incoming ratings."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    stream_df = dataset.stream("movierating")
    recommenders.start_scoring(
        stream_df, dataset["ratings"], warehouse
    ).awaitTermination()
    return warehouse[recommenders.SCORED_TABLE]


def stream_update_recommender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a recommender once, update it from the stream and return each user's top ten movies."""
    dataset = Dataset(spark, data_dir)
    recommender = recommenders.LiveRecommender(Warehouse.at(spark, output_dir))
    recommender.train_once(dataset["ratings"])
    recommender.start(dataset.stream("movierating")).awaitTermination()
    return recommender.recommendations()
