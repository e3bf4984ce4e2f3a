"""Numeric predicates, aggregates and formatting that handle nulls, NaN and very large tables."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cineshard.model import MAX_RATING, MIN_RATING


def within(value: Column, lower: float, upper: float) -> Column:
    """Check ``lower <= value <= upper``. False for null and NaN, so it is safe to negate."""
    return value.isNotNull() & value.between(lower, upper)


def is_valid_rating(value: Column) -> Column:
    """Return whether the value is within the rating scale."""
    return within(value, MIN_RATING, MAX_RATING)


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value.cast("double")) < float("inf")


def rating_sum(rating_column: str = "rating") -> Column:
    """Return the exact sum of ratings with one decimal place.

    The wider type avoids overflow for up to 10^16 rows while Spark still sums 64-bit integers.
    """
    return F.sum(F.col(rating_column).cast("decimal(8,1)"))


def mean_from_totals(total: Column | str, count: Column | str) -> Column:
    """Return the mean of one-decimal ratings as the nearest double, or null if there are none.

    Scaling to integers first means only one rounding, so equal fractions give identical doubles.
    """
    return F.try_divide((_to_column(total) * 10).cast("double"), _to_column(count) * 10)


def high_precision_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` to 22 decimal places, to sort means that would tie as doubles."""
    return total.cast("decimal(38,22)") / count.cast("decimal(16,0)")


def plain_decimal(value: Column) -> Column:
    """Format a double as its shortest string without scientific notation.

    The result has at least one decimal place, e.g. 4.0 or 0.0005.
    """
    text = value.cast("string")
    digits = F.regexp_replace(text, r"^-|\.|0*E.*$", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    negative_exp_text = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits
    )
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    positive_exp_text = F.overlay(padded, F.lit("."), exponent + 2, 0)
    sign = F.when(value < 0, "-").otherwise("")
    expanded = F.concat(
        sign, F.when(exponent < 0, negative_exp_text).otherwise(positive_exp_text)
    )
    return F.when(text.contains("E"), expanded).otherwise(text)


def number_array(values: Sequence[float]) -> Column:
    """Build a constant long or double array of any length as one literal in the query plan."""
    element_type = (
        "bigint" if all(isinstance(value, int) for value in values) else "double"
    )
    items = F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    return items.cast(f"array<{element_type}>")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
