"""Evaluate models on holdout data and verify that they reload from their persisted tables."""

from decimal import Decimal
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from cineshard.functions.numbers import is_finite
from cineshard.learning import queries, taste_segments
from cineshard.learning.hit_rates import hit_rates
from cineshard.learning.rating_predictor import RatingPredictor
from cineshard.learning.tag_classifier import TagClassifier, tag_features
from cineshard.learning.takings_model import TakingsModel, movie_features
from cineshard.model import HOLDOUT_START_TS
from cineshard.operators.skew import find_hot_keys
from cineshard.sources.datasets import Dataset
from cineshard.sources.literals import literal_frame
from tests import odd_rows
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset, measure_shuffle_bytes


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def test_rating_predictor_beats_mean_baseline(spark, medium_dir, warehouse):
    ratings = Dataset(spark, medium_dir)["ratings"]
    holdout = queries.learn_rating_predictor(
        spark, medium_dir, warehouse.folder
    ).toPandas()
    mean = float(
        ratings.where(F.col("ts") < HOLDOUT_START_TS).agg(F.avg("rating")).first()[0]
    )
    labels = holdout.rating.astype(float)
    assert len(holdout) == ratings.where(F.col("ts") >= HOLDOUT_START_TS).count()
    assert holdout.prediction.between(0, 5).all()
    assert rmse(holdout.prediction - labels) < 0.82 * rmse(mean - labels)

    cold_start_df = spark.sql("SELECT -1L AS userid, -1L AS movieid")
    reloaded = RatingPredictor(warehouse.table("rating_offsets"))
    assert reloaded.predict(cold_start_df).first().prediction == pytest.approx(
        mean, abs=1e-4
    )


def test_rating_predictor_recovers_synthetic_biases(spark, warehouse):
    expected = {
        (u, m): Decimal(10 + 2 * u + 3 * m) / 10 for u in range(8) for m in range(8)
    }
    train_rows = [(u, m, rating) for (u, m), rating in expected.items() if u != m]
    ratings = literal_frame(
        spark, train_rows, "userid long, movieid long, rating decimal(2,1)"
    )
    model = RatingPredictor.train(ratings, warehouse.table("offsets"), damping=0)
    holdout = spark.range(8).selectExpr("id AS userid", "id AS movieid")
    actual = {row.userid: row.prediction for row in model.predict(holdout).collect()}
    assert actual == pytest.approx(
        {i: float(expected[i, i]) for i in range(8)}, abs=1e-3
    )


def test_hit_rates_count_only_users_with_recommendations_and_holdout_ratings(spark):
    schema = "userid int, movieid int"
    recommendations = literal_frame(
        spark, [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)], schema
    )
    holdout = literal_frame(spark, [(1, 2), (2, 9), (4, 1)], schema)
    assert hit_rates(recommendations, holdout).first() == (2, 1, 1, 0.25, 0.5)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_taste_segments(spark, request, warehouse, data):
    data_dir = request.getfixturevalue(data)
    segments = queries.cluster_users_by_taste(
        spark, data_dir, warehouse.folder
    ).toPandas()
    sql = """
        SELECT userid, name, count(*) / n AS share
        FROM (SELECT *, count(*) OVER (PARTITION BY userid) AS n FROM ratings QUALIFY n >= 10)
        JOIN (SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid))
        USING (movieid)
        GROUP BY userid, name, n
    """
    shares = connect(data_dir).sql(sql).df()
    profiles = shares.pivot(index="userid", columns="name", values="share").fillna(0)
    segments = segments.set_index("userid").sort_index()
    assert list(segments.index) == list(profiles.index) and set(
        segments.segment
    ) <= set(range(6))
    centroids = profiles.groupby(segments.segment).transform("mean")
    distances = np.square(profiles - centroids).sum(axis=1)
    np.testing.assert_allclose(segments.distance, distances, atol=1e-12)
    assert (
        segments.distance.sum()
        < 0.7 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )
    assert warehouse["taste_segments"].agg(F.sum("users")).first()[0] == len(segments)


def test_tag_classifier_identifies_comedies(spark, medium_dir, warehouse):
    movies = queries.predict_genre_from_tags(
        spark, medium_dir, warehouse.folder
    ).toPandas()
    assert movies.score.between(0, 1).all()
    assert ((movies.split == "unlabelled") == movies.is_comedy.isna()).all()
    scores = dict(list(movies[movies.split == "test"].groupby("is_comedy").score))
    concordance = np.sign(scores[True].to_numpy()[:, None] - scores[False].to_numpy())
    assert (concordance.mean() + 1) / 2 > 0.75

    features = tag_features(Dataset(spark, medium_dir)["tags"])
    rescored = TagClassifier(warehouse.table("comedy_tags")).score(features)
    assert dict(rescored.collect()) == pytest.approx(
        dict(zip(movies.movieid, movies.score))
    )


def test_tag_classifier_fits_on_training_split_only(spark, tmp_path):
    # Tag 1 identifies comedies in the training set. Holdout movies 5 and 10 have labels that
    # contradict it, movie 6 has no genre, and movie 7's only tag is unseen in training.
    tag_by_movie = {1: 1, 2: 1, 3: 2, -4: 2, 5: 1, 10: 2, 6: 1, 7: 9}
    tables = {
        "tags": [
            (user, movie, tag, 0)
            for movie, tag in tag_by_movie.items()
            for user in range(3)
        ],
        "genres": [(1, "Comedy"), (2, "Comedy"), (3, "comedy")],
        "hasagenre": [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (-4, 3), (5, 3), (10, 1)],
    }
    for name, rows in tables.items():
        odd_rows.write_rows(tmp_path / f"{name}.parquet", name, rows)
    actual = {
        r.movieid: r
        for r in queries.predict_genre_from_tags(spark, str(tmp_path)).collect()
    }
    splits_and_labels = [actual[movie][1:3] for movie in (1, -4, 5, 6)]
    assert splits_and_labels == [
        ("train", True),
        ("train", False),
        ("test", False),
        ("unlabelled", None),
    ]
    assert (
        actual[5].score == actual[6].score > actual[7].score == 0.5 > actual[10].score
    )


def test_box_office_model_beats_mean_baseline(spark, medium_dir, warehouse):
    movies = queries.predict_box_office(spark, medium_dir, warehouse.folder).toPandas()
    train, test = (movies[movies.split == name] for name in ("train", "test"))
    assert np.isfinite(movies.prediction).all()
    baseline = rmse(test.log_collection - train.log_collection.mean())
    assert rmse(test.log_collection - test.prediction) < 0.75 * baseline

    features = movie_features(Dataset(spark, medium_dir))
    rescored = TakingsModel(warehouse.table("takings_weights")).predict(features)
    assert dict(rescored.collect()) == pytest.approx(
        dict(zip(movies.movieid, movies.prediction))
    )


def test_box_office_labels_on_edge_case_data(spark, odd_dir):
    sql = """
        WITH totals AS (
          SELECT movieid, ln(sum(collection)) AS log_collection
          FROM (SELECT DISTINCT * FROM boxoffice WHERE isfinite(collection))
          GROUP BY movieid HAVING sum(collection) >= 10
        )
        SELECT movieid, CASE WHEN log_collection IS NULL THEN 'unlabelled'
                             WHEN movieid % 5 = 0 THEN 'test' ELSE 'train' END AS split,
               log_collection, true AS prediction
        FROM movies LEFT JOIN totals USING (movieid)
    """
    movies = queries.predict_box_office(spark, odd_dir)
    actual = movies.withColumn("prediction", is_finite(F.col("prediction")))
    assert_matches_sql(actual, connect(odd_dir), sql)


def test_box_office_model_fits_one_weight_per_genre_id(spark, tmp_path, warehouse):
    revenue_by_genre = {1: 1e3, 68: 1e7, 2**40: 1e5}
    genre_by_movie = {movie: list(revenue_by_genre)[movie % 3] for movie in range(60)}
    tables = {
        "movies": [(movie, "A title") for movie in genre_by_movie],
        "hasagenre": list(genre_by_movie.items()),
        "boxoffice": [
            (movie, "home", revenue_by_genre[genre])
            for movie, genre in genre_by_movie.items()
        ],
        "ratings": [],
    }
    for name, rows in tables.items():
        odd_rows.write_rows(tmp_path / f"{name}.parquet", name, rows)
    movies = queries.predict_box_office(
        spark, str(tmp_path), warehouse.folder
    ).toPandas()
    np.testing.assert_allclose(movies.prediction, movies.log_collection, atol=0.1)
    assert {f"genre_{genre}" for genre in revenue_by_genre} < set(
        dict(warehouse["takings_weights"].collect())
    )


def test_clustering_handles_high_cardinality_genres(spark, tmp_path):
    tables = {
        "genres": [(genre, f"Genre {genre}") for genre in range(1500)],
        "hasagenre": [(genre // 25, genre) for genre in range(1500)],
        "ratings": [
            (u, u % 6 * 10 + i, Decimal(3), 0) for u in range(30) for i in range(10)
        ],
    }
    for name, rows in tables.items():
        odd_rows.write_rows(tmp_path / f"{name}.parquet", name, rows)
    users = queries.cluster_users_by_taste(spark, str(tmp_path)).collect()
    assert (
        len(users) == 30 and len({(row.userid % 6, row.segment) for row in users}) == 6
    )
    assert max(row.distance for row in users) < 1e-20


def write_correlated_ratings(data_dir):
    """Write ratings for 500 users and return the row count.

    Each user rates 40 of 120 movies, with the last rating in the holdout period.
    """
    rows = [
        (
            user,
            (user + i) % 120,
            Decimal(1 + user * i % 5),
            HOLDOUT_START_TS * (i == 39),
        )
        for user in range(500)
        for i in range(40)
    ]
    odd_rows.write_rows(data_dir / "ratings.parquet", "ratings", rows)
    return len(rows)


def test_taste_profiles_use_bounded_partition_sizes(cramped, odd_dir):
    with mock.patch.object(
        taste_segments, "saved", wraps=taste_segments.saved
    ) as saved_spy:
        users = queries.cluster_users_by_taste(cramped, odd_dir).select("userid")
    (profiles,) = saved_spy.call_args_list[0].args
    assert profiles.rdd.getNumPartitions() >= len(odd_rows.tables()["ratings"]) / 40 > 2
    active_users_sql = (
        "SELECT userid FROM ratings GROUP BY userid HAVING count(*) >= 10"
    )
    assert_matches_sql(users, connect(odd_dir), active_users_sql)


def test_hit_rates_shuffle_bytes_per_row_are_bounded(strained):
    recommendations = strained.range(100_000).selectExpr(
        "id DIV 10 AS userid", "id % 10 AS movieid"
    )
    holdout = strained.range(20_000).selectExpr(
        "id DIV 2 AS userid", "id % 2 + 9 AS movieid"
    )
    rates = hit_rates(recommendations, holdout)
    assert 0 < measure_shuffle_bytes(rates) < 8 * 120_000
    assert rates.collect() == [(10_000, 10_000, 10_000, 0.1, 0.5)]


@pytest.mark.parametrize("listed_count", [None, 0, 2000])
def test_hit_rates_match_join_with_hot_keys_duplicates_and_nulls(cramped, listed_count):
    user_expr = "if(id % 2 = 0, 0, nullif(id % 90, 7)) AS userid"
    recommendations = cramped.range(400).selectExpr(
        user_expr, "nullif(id % 23, 5) AS movieid"
    )
    holdout = cramped.range(150, 450).selectExpr(
        user_expr, "nullif(id % 31, 5) AS movieid"
    )
    sql = """
        SELECT count(*), count_if(hit > 0), sum(hit), sum(hit) / sum(listed), sum(hit) / sum(rated)
        FROM (
          SELECT count(a) AS listed, count(b) AS rated, count(a * b) AS hit
          FROM (SELECT *, 1 AS a FROM {lists})
          FULL JOIN (SELECT *, 1 AS b FROM {later}) USING (userid, movieid) GROUP BY userid
        ) WHERE listed > 0 AND rated > 0
    """
    expected = cramped.sql(sql, lists=recommendations, later=holdout)
    assert find_hot_keys(holdout, "userid")
    assert to_multiset(
        hit_rates(recommendations, holdout, listed_count)
    ) == to_multiset(expected)
