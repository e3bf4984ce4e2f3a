"""Data integrity jobs for a dataset's staged rows, rating feed and delete requests.

Output tables are written to ``output_dir``, or to scratch space if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from cineshard.integrity import checks
from cineshard.integrity.cascade import copy_model_with_deletes, count_rows_to_delete
from cineshard.integrity.feed import merge_feed
from cineshard.integrity.staging import INVALID_VALUES_TABLE, conform_staged_rows
from cineshard.integrity.stored import union_model_tables, violation_counts
from cineshard.model import ID_COLUMNS
from cineshard.sources.datasets import Dataset
from cineshard.sources.warehouse import Warehouse


def conform_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the staged rows to the schema and return every value that fails to conform."""
    output = Warehouse.at(spark, output_dir)
    conform_staged_rows(Dataset(spark, data_dir)["staged_rows"], output)
    return output[INVALID_VALUES_TABLE]


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of staged rows."""
    return checks.find_null_violations(Dataset(spark, data_dir)["staged_rows"])


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged ratings that round to a value below 0 or above 5."""
    return checks.find_out_of_range_ratings(Dataset(spark, data_dir)["staged_rows"])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged primary keys that are duplicated in staging or already stored."""
    dataset = Dataset(spark, data_dir)
    return checks.find_duplicate_keys(dataset["staged_rows"], dataset)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in staged ratings, tags and genre links."""
    dataset = Dataset(spark, data_dir)
    return checks.find_foreign_key_violations(dataset["staged_rows"], dataset)


def audit_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per stored table and constraint, as Parquet does not enforce constraints."""
    return violation_counts(Dataset(spark, data_dir))


def preview_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the delete requests would remove from each table, without writing anything."""
    dataset = Dataset(spark, data_dir)
    return count_rows_to_delete(dataset, dataset["delete_requests"])


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the delete requests and return the ids of all remaining rows."""
    dataset = Dataset(spark, data_dir)
    output = Warehouse.at(spark, output_dir)
    copy_model_with_deletes(dataset, dataset["delete_requests"], output)
    return union_model_tables(output).select("table_name", *ID_COLUMNS)


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed and return all ratings, each marked as kept, updated or inserted."""
    dataset = Dataset(spark, data_dir)
    output = Warehouse.at(spark, output_dir)
    return merge_feed(dataset["movierating"], dataset, output)
