"""UTC calendar arithmetic that does not depend on the session's time zone."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))


def split_by_utc_month(df: DataFrame, timestamp_column: str) -> list[DataFrame]:
    """Return one DataFrame per non-empty UTC month, oldest first, allowing predicate pushdown."""
    month = F.trunc(utc_date(F.unix_seconds(timestamp_column)), "month")
    epoch_days = df.select(F.unix_date(month)).distinct().dropna().collect()
    month_starts = [
        F.timestamp_seconds(F.lit(day * _SECONDS_PER_DAY))
        for (day,) in sorted(epoch_days)
    ]
    start_filters = [F.col(timestamp_column) >= start for start in month_starts]
    return [
        df.filter(start_filter & ~next_filter)
        for start_filter, next_filter in pairwise([*start_filters, F.lit(False)])
    ]
