"""Check that approximate results are within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from cineshard.profiling.queries import approx_range_bounds
from cineshard.reports.queries import approx_genre_raters
from tests.comparing import connect


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_range_bounds_within_tolerance(spark, data_dir):
    sql = "SELECT collection FROM boxoffice WHERE isfinite(collection) ORDER BY 1"
    values = [row[0] for row in connect(data_dir).execute(sql).fetchall()]
    bounds = sorted(approx_range_bounds(spark, data_dir).collect())
    assert [row.cut for row in bounds] == list(range(1, 20))
    rank_tolerance = len(values) / 1_000 + 1
    for cut, bound in bounds:
        assert bound in values
        assert bisect_left(values, bound) - rank_tolerance <= cut * len(values) / 20
        assert bisect_right(values, bound) + rank_tolerance >= cut * len(values) / 20


def test_approx_genre_raters_within_tolerance(strained, data_dir):
    sql = """
        SELECT name, coalesce(origin, 'either'), count(DISTINCT userid)
        FROM (
          SELECT 'stored' AS origin, userid, movieid FROM ratings
          UNION ALL SELECT 'feed', userid, movieid FROM movierating WHERE userid IS NOT NULL
        ) JOIN hasagenre USING (movieid) JOIN genres USING (genreid)
        GROUP BY name, ROLLUP (origin)
    """
    exact = {row[:2]: row[2] for row in connect(data_dir).execute(sql).fetchall()}
    estimated = {
        row[:2]: row.raters for row in approx_genre_raters(strained, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
