"""Loading jobs that run on a dataset's rating lines and stored ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.errors import TableExistsError
from cineshard.functions.numbers import rating_sum
from cineshard.loading.ratings import append_valid_files, reconcile_ratings
from cineshard.model import HOLDOUT_START_TS, LIKE_THRESHOLD
from cineshard.sources.datasets import Dataset
from cineshard.sources.literals import literal_frame
from cineshard.sources.warehouse import Warehouse


def append_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rating files with no invalid lines to a new table and return a report on all files."""
    lines = Dataset(spark, data_dir)["rating_lines"]
    return append_valid_files(lines, Warehouse.at(spark, output_dir), "ratings")


def reconcile_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-movie pairs that differ between the rating files and the stored ratings."""
    dataset = Dataset(spark, data_dir)
    return reconcile_ratings(dataset["rating_lines"], dataset["ratings"])


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each write mode on a named table and report its row count and rating sum after each write.

    The table is created from ratings before 2024, then later ratings are appended. A second create
    is rejected. Finally, the table is overwritten with its own rows rated above ``LIKE_THRESHOLD``.
    """
    ratings = Dataset(spark, data_dir)["ratings"]
    warehouse = Warehouse.temporary(spark)
    table_name = "kept_ratings"
    is_before_holdout = F.col("ts") < HOLDOUT_START_TS

    def run_write_step(
        step: str, df: DataFrame, mode: str
    ) -> tuple[str, bool, int, float]:
        try:
            stored_df, succeeded = warehouse.store(table_name, df, mode), True
        except TableExistsError:
            stored_df, succeeded = warehouse[table_name], False
        row_count, rating_total = stored_df.agg(
            F.count("*"), rating_sum().cast("double")
        ).first()
        return step, succeeded, row_count, rating_total or 0.0

    step_results = [
        run_write_step("create", ratings.filter(is_before_holdout), "create"),
        run_write_step("append", ratings.filter(~is_before_holdout), "append"),
        run_write_step("create_again", ratings, "create"),
        run_write_step(
            "replace",
            warehouse[table_name].filter(F.col("rating") > LIKE_THRESHOLD),
            "replace",
        ),
    ]
    schema = "step string, succeeded boolean, row_count bigint, rating_sum double"
    return literal_frame(spark, step_results, schema)
