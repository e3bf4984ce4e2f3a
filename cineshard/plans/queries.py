"""Entry points that run the multi-step pipelines on a dataset.

Output tables are written to ``output_dir``, or to scratch space if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.fragments.dealing import partition_table_round_robin
from cineshard.fragments.layout import DEFAULT_FRAGMENTS
from cineshard.fragments.lookups import BASE_TABLE
from cineshard.functions.places import encode_row_position
from cineshard.loading.ratings import append_lines, load_lines
from cineshard.model import HOLDOUT_START_TS
from cineshard.operators.ordering import POSITION, add_row_numbers
from cineshard.operators.skew import salted_join
from cineshard.plans import fragment_loads
from cineshard.plans.model_load import load_staged_rows
from cineshard.plans.report_tables import store_report_tables, summarise_report_tables
from cineshard.plans.title_tables import FREQUENT_TITLE_MEANS_SQL, publish_title_tables
from cineshard.sources.datasets import Dataset
from cineshard.sources.exports import read_export
from cineshard.sources.scratch import saved, scratch_scope
from cineshard.sources.warehouse import Warehouse


def load_movie_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    run: str | None = None,
) -> DataFrame:
    """Write the model with valid staged rows appended, and return each staged row's verdict."""
    dataset = Dataset(spark, data_dir)
    return load_staged_rows(
        dataset["staged_rows"], Warehouse.at(spark, output_dir), dataset, strict, run
    )


def build_report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    userid: int | None = None,
    run: str | None = None,
) -> DataFrame:
    """Write the twelve report tables and return the row count and measure total of each."""
    output = Warehouse.at(spark, output_dir)
    store_report_tables(Dataset(spark, data_dir), output, userid, run)
    return summarise_report_tables(output)


def load_range_fragment_insert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fragments: int = DEFAULT_FRAGMENTS,
    run: str | None = None,
) -> DataFrame:
    """Load rating lines into range fragments, insert the feed, and summarise each fragment."""
    dataset = Dataset(spark, data_dir)
    output = Warehouse.at(spark, output_dir)
    lines = dataset["rating_lines"]
    feed = dataset["movierating"]
    return fragment_loads.load_by_range(lines, feed, output, fragments, run)


def load_round_robin_insert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fragments: int = DEFAULT_FRAGMENTS,
    run: str | None = None,
) -> DataFrame:
    """Load rating lines round-robin, insert the feed, and summarise each fragment."""
    dataset = Dataset(spark, data_dir)
    output = Warehouse.at(spark, output_dir)
    lines = dataset["rating_lines"]
    feed = dataset["movierating"]
    return fragment_loads.load_round_robin(lines, feed, output, fragments, run)


def load_fragment_lookup_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_fragments: int = DEFAULT_FRAGMENTS,
    round_robin_fragments: int = DEFAULT_FRAGMENTS,
    lower: float = 1.5,
    upper: float = 3.5,
    value: float = 4.5,
    run: str | None = None,
) -> DataFrame:
    """Load rating lines into both layouts, export two lookups, and return the exported lines."""
    lines = Dataset(spark, data_dir)["rating_lines"]
    output = Warehouse.at(spark, output_dir)
    exports = fragment_loads.load_and_export_lookups(
        lines,
        output,
        range_fragments,
        round_robin_fragments,
        (lower, upper),
        value,
        run,
    )
    range_lines, point_lines = (
        read_export(spark, output.path(name)).select(
            F.lit(name).alias("output_name"), "line"
        )
        for name in exports
    )
    return range_lines.union(point_lines)


def deal_stored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fragments: int = DEFAULT_FRAGMENTS,
) -> DataFrame:
    """Load every other rating file, append the rest, then partition the table round-robin.

    The partitioning step reads the table by name. Returns the rows of the fragments, with
    positions ordered by load, then file name, then line.
    """
    lines = Dataset(spark, data_dir)["rating_lines"]
    output = Warehouse.at(spark, output_dir)
    indexed_lines = lines.withColumn(
        "line_id", encode_row_position(F.col("line_id"), file=F.col("file_name"))
    )
    with scratch_scope(spark):
        files = add_row_numbers(
            lines.select("file_name").distinct(), ["file_name"]
        ).rows
        file_groups = (
            files.filter(F.col(POSITION) % 2 == parity).drop(POSITION)
            for parity in (0, 1)
        )
        initial_lines, remaining_lines = (
            salted_join(indexed_lines, group, "file_name", "left_semi")
            for group in file_groups
        )
        load_lines(initial_lines, output, BASE_TABLE, ordered=True)
        append_lines(remaining_lines, output, BASE_TABLE)
    return partition_table_round_robin(output, BASE_TABLE, fragments).read()


def publish_tables_for_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the title tables twice and return the result of querying them by name each time.

    Edition 1 is built from the ratings before 2024. Edition 2, from all ratings, replaces it.
    """
    dataset = Dataset(spark, data_dir)
    output = Warehouse.at(spark, output_dir)

    def publish_and_query(edition: int, ratings: DataFrame) -> DataFrame:
        publish_title_tables(ratings, dataset["movies"], output)
        return saved(
            spark.sql(FREQUENT_TITLE_MEANS_SQL).select(
                F.lit(edition).alias("edition"), "*"
            )
        )

    first_edition = publish_and_query(
        1, dataset["ratings"].filter(F.col("ts") < HOLDOUT_START_TS)
    )
    return first_edition.union(publish_and_query(2, dataset["ratings"]))
