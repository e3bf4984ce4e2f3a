from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from cineshard.plain_sql import read_query_sql
from cineshard.recommend import queries
from cineshard.recommend.audiences import find_similar_audiences
from cineshard.recommend.graph import compute_random_walk_scores
from cineshard.recommend.mean_similarity import recommendations
from cineshard.sources.datasets import Dataset
from cineshard.sources.literals import literal_frame
from cineshard.sources.scratch import saved
from tests.comparing import assert_matches_sql, connect
from tests.helpers import get_physical_plan


def reference_predictions(ratings: pd.DataFrame):
    """Yield each user ID with brute-force predictions for unrated movies scoring above 3.9."""
    ratings = ratings.astype({"rating": float})
    means = ratings.groupby("movieid").rating.mean()
    for userid, user_ratings in ratings.groupby("userid"):
        unrated = means.drop(user_ratings.movieid)
        weights = (
            1
            - np.abs(
                unrated.to_numpy()[:, None] - means[user_ratings.movieid].to_numpy()
            )
            / 5
        )
        predictions = pd.Series(
            weights @ user_ratings.rating.to_numpy(), unrated.index
        ) / weights.sum(axis=1)
        yield userid, predictions[predictions.round(9) > 3.9]


@pytest.mark.parametrize(
    ("session", "data"), [("strained", "odd_dir"), ("spark", "small_dir")]
)
def test_top_n_recommendations_match_brute_force_scoring(request, session, data):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    top_n = (
        queries.recommend_top_all_users(spark, data_dir).toPandas().sort_values("place")
    )
    for userid, expected in reference_predictions(
        Dataset(spark, data_dir)["ratings"].toPandas()
    ):
        actual = top_n[top_n.userid == userid]
        assert list(actual.place) == list(range(1, min(10, len(expected)) + 1))
        assert actual.movieid.is_unique
        np.testing.assert_allclose(actual.prediction, expected.nlargest(10), 0, 1e-10)
        np.testing.assert_allclose(
            actual.prediction, expected[actual.movieid], 0, 1e-10
        )


@pytest.mark.parametrize(
    "userid",
    [0, 42, 43, 999],
    ids=["rated most", "zero weights", "exactly 3.9", "no ratings"],
)
def test_single_user_recommendations_match_reference(spark, odd_dir, warehouse, userid):
    expected_by_user = dict(
        reference_predictions(Dataset(spark, odd_dir)["ratings"].toPandas())
    )
    queries.recommend(spark, odd_dir, userid, warehouse.folder)
    actual = {
        row.movieid: row.prediction for row in warehouse["recommendation"].collect()
    }
    assert actual == pytest.approx(dict(expected_by_user.get(userid, {})))


@pytest.mark.parametrize("inlined_ratings", [59, 60])
def test_candidates_are_sorted_only_when_ratings_exceed_inline_limit(
    spark, inlined_ratings
):
    means, ratings = np.random.default_rng(0).integers(0, 51, (2, 200)) / 10
    movie_means = literal_frame(
        spark, list(enumerate(means.tolist())), "movieid long, mean double"
    )
    user_ratings = literal_frame(
        spark, list(enumerate(ratings[:60].tolist())), "movieid long, rating double"
    )
    movies = movie_means.selectExpr("movieid", "'' AS title")
    actual = recommendations(movie_means, user_ratings, movies, 0, inlined_ratings)
    weights = 1 - np.abs(means[60:, None] - means[:60]) / 5
    expected = dict(enumerate(weights @ ratings[:60] / weights.sum(axis=1), start=60))
    assert ("Window" in get_physical_plan(actual)) == (inlined_ratings < 60)
    assert dict(actual.drop("title").collect()) == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("overlap", [0.2, 0.35, 1.0])
def test_prefix_filter_has_no_false_negatives_at_custom_thresholds(
    spark, odd_dir, overlap
):
    actual = find_similar_audiences(
        Dataset(spark, odd_dir)["ratings"], overlap
    ).toArrow()
    sql = read_query_sql(queries.approx_similar_audiences).replace(
        ">= 0.5", f">= {overlap}"
    )
    assert len(actual) > 0
    assert_matches_sql(actual, connect(odd_dir), sql)


@pytest.mark.parametrize(
    ("steps", "score"), [(2, None), (3, 0.85**3 / 4), (4, 0.15 * 0.85**3 / 4)]
)
def test_random_walk_scores_on_path_graph(spark, steps, score):
    likes = [(user, movie, Decimal("4.0")) for user, movie in [(1, 1), (2, 1), (2, 2)]]
    rows = [*likes, (2, 3, Decimal("3.9"))]
    ratings = literal_frame(
        spark, rows, "userid long, movieid long, rating decimal(2,1)"
    )
    actual = dict(compute_random_walk_scores(ratings, 1, steps).collect())
    assert actual == pytest.approx({} if score is None else {2: score})
