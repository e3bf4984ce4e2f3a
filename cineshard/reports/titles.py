"""Reports by title. Movies are grouped by exact match on their title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.functions.numbers import mean_from_totals
from cineshard.integrity.cascade import find_rows_to_delete
from cineshard.reports.totals import average, aggregate_movie_totals, merge_totals_exprs
from cineshard.sources.datasets import TableProvider
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse

FREQUENT_MIN_RATINGS = 10
REPORT_TABLE = "title_ratings"
CHANGES_TABLE = "title_changes"

# Wide enough for any sum, and fixed so that updates preserve the stored column type.
_SUM_TYPE = "decimal(28,1)"


def aggregate_title_totals(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ``rating_count`` and ``rating_sum`` for each rated title."""
    return (
        movie_totals.join(movies, "movieid").groupBy("title").agg(*merge_totals_exprs())
    )


def title_counts(title_totals: DataFrame, min_ratings: int = 1) -> DataFrame:
    """Return ``(title, countofratings)`` for titles with at least ``min_ratings`` ratings."""
    frequent_titles = title_totals.filter(F.col("rating_count") >= min_ratings)
    return frequent_titles.select(
        "title", F.col("rating_count").alias("countofratings")
    )


def compute_title_means(title_totals: DataFrame) -> DataFrame:
    """Return ``(title, average)``, averaging individual ratings rather than per-movie means."""
    return title_totals.select("title", average())


def store_title_report(model: TableProvider, warehouse: Warehouse) -> None:
    """Store each title's rating count and mean, plus the exact sum for incremental updates."""
    title_totals = aggregate_title_totals(
        aggregate_movie_totals(model["ratings"]), model["movies"]
    )
    warehouse.table(REPORT_TABLE).replace(_build_report_rows(title_totals))


def refresh_title_report(
    model: TableProvider,
    delete_requests: DataFrame,
    warehouse: Warehouse,
    batch: Batch | None = None,
) -> DataFrame:
    """Subtract the deleted ratings from the stored report and return the changed titles.

    ``model`` is the state before the delete. Only the deleted ratings are aggregated; the sums are
    exact, so the result matches a full recompute. Retrying a ``batch`` is idempotent.
    """
    report_table = warehouse.table(REPORT_TABLE)
    changes_table = warehouse.table(CHANGES_TABLE)
    deleted_totals = aggregate_title_totals(
        aggregate_movie_totals(find_rows_to_delete(model["ratings"], delete_requests)),
        model["movies"],
    )
    changes_table.replace(
        report_table.read()
        .join(deleted_totals.toDF("title", "lost_count", "lost_sum"), "title")
        .select(
            "title",
            F.col("rating_count").alias("old_count"),
            F.col("average").alias("old_average"),
            (F.col("rating_count") - F.col("lost_count")).alias("rating_count"),
            (F.col("rating_sum") - F.col("lost_sum")).alias("rating_sum"),
        ),
        batch,
    )
    changed_df = changes_table.read()
    unchanged_df = report_table.read().join(changed_df, "title", "left_anti")
    updated_df = _build_report_rows(changed_df.filter(F.col("rating_count") > 0))
    report_table.rewrite(
        unchanged_df.unionByName(updated_df), report_table.folders(), batch
    )

    was_frequent = F.col("old_count") >= FREQUENT_MIN_RATINGS
    return changed_df.select(
        "title",
        "old_count",
        "old_average",
        F.col("rating_count").alias("new_count"),
        mean_from_totals("rating_sum", "rating_count").alias("new_average"),
        (was_frequent & (F.col("rating_count") < FREQUENT_MIN_RATINGS)).alias(
            "left_frequent"
        ),
    )


def _build_report_rows(title_totals: DataFrame) -> DataFrame:
    return title_totals.select(
        "title", "rating_count", F.col("rating_sum").cast(_SUM_TYPE), average()
    )
