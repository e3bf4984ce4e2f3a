import random
from bisect import bisect_left
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cineshard.functions.intervals import (
    count_cuts_below,
    equal_width_bounds,
    equal_width_integer_bounds,
)
from cineshard.functions.numbers import (
    high_precision_ratio,
    mean_from_totals,
    plain_decimal,
    within,
)
from cineshard.functions.times import utc_date
from cineshard.sources.literals import literal_frame
from tests.helpers import get_physical_plan


def evaluate(spark, values, data_type, build_expr):
    df = literal_frame(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(build_expr(F.col("v"))).collect()]


@pytest.mark.parametrize("count", [0, 1, 4, 32, 33, 500])
def test_count_cuts_below_matches_bisect_left(spark, count):
    rng = random.Random(count)
    cuts = sorted(rng.randrange(100) / 3 for _ in range(count))
    values = [i / 3 for i in range(-2, 103)]
    actual = evaluate(spark, values, "double", lambda v: count_cuts_below(v, cuts))
    assert actual == [bisect_left(cuts, value) for value in values]


@given(st.floats(-1e9, 1e9), st.floats(1e-3, 1e9), st.integers(1, 50))
def test_equal_width_bounds_are_sorted_with_exact_endpoints(lower, width, count):
    bounds = equal_width_bounds(lower, lower + width, count)
    assert (bounds[0], bounds[-1], len(bounds)) == (lower, lower + width, count + 1)
    assert bounds == sorted(bounds)


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1), min_size=3, max_size=3),
    st.integers(1, 9),
)
def test_integer_bounds_are_exact(numbers, count):
    lower, key, upper = sorted(numbers)
    cuts = equal_width_integer_bounds(lower, upper, count)[1:-1]
    bucket = min(
        i for i in range(count) if count * (key - lower) <= (i + 1) * (upper - lower)
    )
    assert bisect_left(cuts, key) == bucket


def test_plain_decimal_has_no_exponent(spark):
    texts = [
        "4.0",
        "3.25",
        "0.0005",
        "-0.00001234",
        "10000000.0",
        "12345678.5",
        "-1200000000.0",
    ]
    assert evaluate(spark, [*map(float, texts), None], "double", plain_decimal) == [
        *texts,
        None,
    ]


def test_within_is_false_for_null_and_nan(spark):
    values = [0.0, 5.0, 5.01, None, float("nan")]
    actual = evaluate(spark, values, "double", lambda v: within(v, 0, 5))
    assert actual == [True, True, False, False, False]


def test_equal_fractions_give_identical_means(spark):
    means = evaluate(
        spark,
        range(1, 200),
        "bigint",
        lambda n: mean_from_totals(n * Decimal("3.9"), n),
    )
    assert set(means) == {3.9}


def test_high_precision_ratio_orders_means_beyond_double_precision(spark):
    counts = [10**9, 10**9 + 1]
    assert len({(4 * n + 0.1) / n for n in counts}) == 1
    means = evaluate(
        spark,
        counts,
        "bigint",
        lambda n: high_precision_ratio(4 * n + Decimal("0.1"), n),
    )
    assert means[0] > means[1]


def test_utc_date_ignores_the_session_time_zone(spark):
    actual = evaluate(spark, [-1, 0, 86_399, 86_400], "bigint", utc_date)
    assert actual == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_range_filter_is_pushed_down_to_parquet_scan(spark, odd_dir):
    feed_df = spark.read.parquet(f"{odd_dir}/movierating.parquet")
    pushed = get_physical_plan(feed_df.filter(within(F.col("rating"), 0, 5))).split(
        "PushedFilters"
    )[1]
    assert (
        "GreaterThanOrEqual(rating,0.0)" in pushed
        and "LessThanOrEqual(rating,5.0)" in pushed
    )
