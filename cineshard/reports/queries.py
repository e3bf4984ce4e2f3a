"""Report entry points that run against a dataset's movie model."""

from pyspark.sql import DataFrame, SparkSession

from cineshard.reports import genres, movies, tags, titles, users
from cineshard.reports.totals import aggregate_movie_totals
from cineshard.sources.datasets import Dataset
from cineshard.sources.warehouse import Warehouse


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in each genre, omitting genres with no movies."""
    return genres.count_movies_per_genre(Dataset(spark, data_dir))


def genre_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per genre name."""
    dataset = Dataset(spark, data_dir)
    return genres.genre_means(aggregate_movie_totals(dataset["ratings"]), dataset)


def frequently_rated(
    spark: SparkSession, data_dir: str, min_ratings: int = titles.FREQUENT_MIN_RATINGS
) -> DataFrame:
    """Return the titles with at least ``min_ratings`` ratings (ten by default)."""
    return titles.title_counts(
        _load_title_totals(Dataset(spark, data_dir)), min_ratings
    )


def movies_in_genre(
    spark: SparkSession, data_dir: str, genre: str = "Comedy"
) -> DataFrame:
    """Return the movies in ``genre``."""
    return genres.get_movies_in_genre(Dataset(spark, data_dir), genre)


def title_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of each rated title."""
    return titles.compute_title_means(_load_title_totals(Dataset(spark, data_dir)))


def avg_rating_in_genre(
    spark: SparkSession, data_dir: str, genre: str = "Comedy"
) -> DataFrame:
    """Compute the mean of all ratings of movies in ``genre``."""
    dataset = Dataset(spark, data_dir)
    return genres.mean_rating_in(
        aggregate_movie_totals(dataset["ratings"]), dataset, [genre]
    )


def avg_rating_in_both(
    spark: SparkSession, data_dir: str, first: str = "Comedy", second: str = "Romance"
) -> DataFrame:
    """Compute the mean of all ratings of movies that belong to both genres."""
    dataset = Dataset(spark, data_dir)
    return genres.mean_rating_in(
        aggregate_movie_totals(dataset["ratings"]), dataset, [first, second]
    )


def avg_rating_excluding(
    spark: SparkSession, data_dir: str, genre: str = "Romance", excluded: str = "Comedy"
) -> DataFrame:
    """Compute the mean of all ratings of movies in ``genre`` but not in ``excluded``."""
    dataset = Dataset(spark, data_dir)
    return genres.mean_rating_in(
        aggregate_movie_totals(dataset["ratings"]), dataset, [genre], [excluded]
    )


def user_ratings(
    spark: SparkSession, data_dir: str, userid: int | None = None
) -> DataFrame:
    """Return a user's ratings, defaulting to the user whose mean rating is closest to 3.9."""
    ratings = Dataset(spark, data_dir)["ratings"]
    return users.get_user_ratings(ratings, users.resolve_userid(ratings, userid))


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ratings per genre pair, for movies in both genres and in only the first."""
    return genres.compute_genre_pair_means(Dataset(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten highest-rated movies among those with at least ten ratings."""
    return genres.rank_movies_per_genre(Dataset(spark, data_dir))


def genre_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and month, including the cumulative mean."""
    return genres.compute_monthly_means(Dataset(spark, data_dir))


def genre_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate box office revenue per genre, along with the ratings of the same movies."""
    dataset = Dataset(spark, data_dir)
    return genres.aggregate_revenue_and_ratings(dataset, dataset["boxoffice"])


def approx_genre_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct raters per genre in the model, in the feed and in their union."""
    dataset = Dataset(spark, data_dir)
    return genres.estimate_distinct_raters(dataset, dataset["movierating"])


def movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the catalog: one row per movie with genres, rating stats and top tags."""
    catalog_df = movies.catalog(Dataset(spark, data_dir))
    return Warehouse.at(spark, output_dir).store("catalog", catalog_df, "replace")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their activity and most-rated genre."""
    return users.build_user_profiles(Dataset(spark, data_dir))


def tag_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per tag, the mean rating that users gave the movies they applied it to."""
    return tags.compute_tag_means(Dataset(spark, data_dir))


def refresh_reports_after_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the title report, apply the delete requests to it, and return the changed titles."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    titles.store_title_report(dataset, warehouse)
    return titles.refresh_title_report(dataset, dataset["delete_requests"], warehouse)


def _load_title_totals(dataset: Dataset) -> DataFrame:
    return titles.aggregate_title_totals(
        aggregate_movie_totals(dataset["ratings"]), dataset["movies"]
    )
