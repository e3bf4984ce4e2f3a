"""Streaming jobs that update stored reports. Each batch is pre-aggregated, then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cineshard.functions.numbers import is_valid_rating
from cineshard.functions.times import utc_date
from cineshard.reports.genres import get_distinct_genre_links
from cineshard.reports.titles import FREQUENT_MIN_RATINGS
from cineshard.reports.totals import merge_totals_exprs
from cineshard.session import default_settings, run_concurrently
from cineshard.sources.datasets import TableProvider
from cineshard.sources.keyed import KeyedTable, newest, make_sum_combiner
from cineshard.sources.scratch import saved
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse
from cineshard.streaming.batches import first_arrivals, start_batches

TOO_LATE_TABLE = "too_late_ratings"

# Keep state on the executors' disks and checkpoint only its changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def genre_report(warehouse: Warehouse) -> KeyedTable:
    """Return the table of ``rating_count``, ``rating_sum`` and ``average`` per genre ``name``."""
    return _running_means_table(warehouse, "genre_ratings", "name")


def daily_report(warehouse: Warehouse) -> KeyedTable:
    """Return the table of rating count, sum and average per ``movieid`` and ``rated_on`` date."""
    return _running_means_table(warehouse, "daily_movie_ratings", "movieid", "rated_on")


def frequent_titles(warehouse: Warehouse) -> KeyedTable:
    """Return the table of ``countofratings`` for each ``title`` that has reached the threshold."""
    keep_max_count = newest(["title"], ["countofratings"])
    return KeyedTable(warehouse.table("frequent_titles"), ["title"], keep_max_count)


def start_genre_means(
    stream_df: DataFrame,
    tables: TableProvider,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``genre_report`` from the stream, counting each valid rating once per genre ID."""
    report = genre_report(warehouse)
    genre_links_df = get_distinct_genre_links(tables)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        movie_totals_df = _aggregate_ratings(batch_df, "movieid")
        report.merge(
            movie_totals_df.join(genre_links_df, "movieid").drop("movieid"), batch
        )

    valid_df = stream_df.filter(is_valid_rating(F.col("rating"))).select(
        "movieid", "rating"
    )
    return start_batches(valid_df, warehouse, "genre_means", process_batch, interval)


def start_frequent_titles(
    stream_df: DataFrame,
    movies_df: DataFrame,
    warehouse: Warehouse,
    min_ratings: int = FREQUENT_MIN_RATINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``frequent_titles`` from the stream, deduplicating by user and movie."""
    counts_table = KeyedTable(
        warehouse.table("title_counts"), ["title"], make_sum_combiner("title")
    )
    report = frequent_titles(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        movie_counts_df = batch_df.groupBy("movieid").count().join(movies_df, "movieid")
        increments_df = saved(
            movie_counts_df.groupBy("title").agg(F.sum("count").alias("countofratings"))
        )
        counts_table.merge(increments_df, batch)
        updated_df = counts_table.read_near(increments_df).join(
            increments_df, "title", "left_semi"
        )
        report.merge(updated_df.filter(F.col("countofratings") >= min_ratings), batch)

    valid_df = (
        stream_df.filter(is_valid_rating(F.col("rating")))
        .select("userid", "movieid")
        .dropna()
    )
    with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        return start_batches(
            _deduplicate_stream(valid_df),
            warehouse,
            "frequent_titles",
            process_batch,
            interval,
        )


def start_daily_means(
    stream_df: DataFrame,
    warehouse: Warehouse,
    max_delay_hours: int = 168,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``daily_report`` from the stream by UTC rating date, deduplicating by ``seq``.

    A row received more than ``max_delay_hours`` after it was rated goes to ``too_late_ratings``.
    Lateness depends only on the row's timestamps, so a replay in any order gives the same report.
    """
    report = daily_report(warehouse)
    seen_seqs_table = warehouse.table("counted_seqs")
    late_table = warehouse.table(TOO_LATE_TABLE)
    delay_micros = F.unix_micros("received_at") - F.unix_micros("rated_at")
    is_late = delay_micros > max_delay_hours * 3_600_000_000

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with first_arrivals(batch_df, seen_seqs_table, batch) as deduplicated_df:
            on_time_df = deduplicated_df.filter(~is_late)
            dated_df = on_time_df.withColumn(
                "rated_on", utc_date(F.unix_seconds("rated_at"))
            )
            writes = [
                lambda: report.merge(
                    _aggregate_ratings(dated_df, "movieid", "rated_on"), batch
                ),
                lambda: late_table.append(deduplicated_df.filter(is_late), batch),
            ]
            run_concurrently(warehouse.spark, writes)

    valid_df = stream_df.dropna(subset=["movieid", "rated_at"]).filter(
        is_valid_rating(F.col("rating"))
    )
    return start_batches(valid_df, warehouse, "daily_means", process_batch, interval)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task. Partial aggregation combines
    them before the shuffle, and a row is new if its earliest and latest batch times are equal.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


def _aggregate_ratings(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).agg(
        F.count("*").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("average"),
    )


def _running_means_table(warehouse: Warehouse, name: str, *key_cols: str) -> KeyedTable:
    def merge_totals(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*key_cols).agg(*merge_totals_exprs())
        return totals_df.withColumn(
            "average", F.col("rating_sum") / F.col("rating_count")
        )

    return KeyedTable(warehouse.table(name), key_cols, merge_totals)
