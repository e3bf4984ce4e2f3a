"""Sort and join queries over a dataset's rating feed and box-office revenue.

Output tables are written to ``output_dir``, or to scratch space if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from cineshard.operators.joins import join_tables, join_with_suffix
from cineshard.operators.ordering import sort_table
from cineshard.operators.sizing import estimate_partitions_for_rows
from cineshard.sources.datasets import Dataset
from cineshard.sources.scratch import saved
from cineshard.sources.warehouse import Warehouse


def parallel_sort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sort the rating feed by ascending rating and write it with each row's position."""
    output = Warehouse.at(spark, output_dir).table("sorted_ratings")
    return sort_table(Dataset(spark, data_dir)["movierating"], "rating", output)


def parallel_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the rating feed with box-office revenue on ``movieid`` and write the result."""
    dataset = Dataset(spark, data_dir)
    output = Warehouse.at(spark, output_dir).table("ratings_with_takings")
    return join_tables(
        dataset["movierating"], dataset["boxoffice"], "movieid", "movieid", output
    )


def join_then_sort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join ratings with box-office revenue and write the result sorted by ascending revenue."""
    dataset = Dataset(spark, data_dir)
    joined = join_with_suffix(
        dataset["movierating"], dataset["boxoffice"], "movieid", "movieid"
    )
    projected = saved(
        joined.select("seq", "userid", "movieid", "rating", "market1", "collection1")
    )
    output = Warehouse.at(spark, output_dir).table("ratings_by_takings")
    return sort_table(
        projected,
        "collection1",
        output,
        estimate_partitions_for_rows(spark, projected.count()),
    )
