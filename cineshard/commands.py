"""CLI commands that take paths to rating files, tables and layouts instead of a dataset."""

from pyspark.sql import DataFrame, SparkSession

from cineshard.fragments.audit import audit, repair
from cineshard.fragments.compaction import DEFAULT_FILE_ROWS, compact_layout
from cineshard.fragments.dealing import partition_table_round_robin
from cineshard.fragments.layout import DEFAULT_FRAGMENTS
from cineshard.fragments.lookups import BothLayouts, open_layout
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.fragments.schemes import equal_width_scheme
from cineshard.integrity.cascade import delete_from_model
from cineshard.loading.ratings import (
    append_lines,
    append_valid_files,
    load_rating_files,
)
from cineshard.model import MAX_RATING, MIN_RATING
from cineshard.operators.joins import join_tables
from cineshard.operators.ordering import sort_table
from cineshard.plans import fragment_loads
from cineshard.plans.runs import create_run_batch
from cineshard.sources.arrivals import has_arrival_order
from cineshard.sources.datasets import read_table
from cineshard.sources.exports import export_text
from cineshard.sources.literals import literal_frame
from cineshard.sources.rating_files import (
    RATING_SCHEMA,
    read_ordered_lines,
    scan_ordered_lines,
    stream_lines,
)
from cineshard.sources.tables import ARRIVAL_ORDER, Table
from cineshard.sources.views import publish_tables
from cineshard.sources.warehouse import Warehouse
from cineshard.streaming.ingest import start_loading


def load_files(
    spark: SparkSession, files: str, warehouse: str, table: str, strict: bool = False
) -> DataFrame:
    """Overwrite a table with ratings loaded from text files."""
    return load_rating_files(files, Warehouse(spark, warehouse), table, strict)


def load_more_files(
    spark: SparkSession,
    files: str,
    warehouse: str,
    table: str,
    strict: bool = False,
    run: str | None = None,
) -> DataFrame:
    """Append valid lines from text files to a table. Idempotent for a given run name."""
    lines = scan_ordered_lines(spark, files)
    return append_lines(
        lines, Warehouse(spark, warehouse), table, strict, create_run_batch(run)
    )


def append_files(
    spark: SparkSession, files: str, warehouse: str, table: str
) -> DataFrame:
    """Append each new text file with no invalid lines to a table, and report on every file."""
    return append_valid_files(
        read_ordered_lines(spark, files), Warehouse(spark, warehouse), table
    )


def follow_files(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    table: str,
    interval: str | None = None,
) -> None:
    """Ingest new text files from a folder, and keep polling if an interval is given."""
    lines = stream_lines(spark, folder)
    start_loading(
        lines, Warehouse(spark, warehouse), table, interval
    ).awaitTermination()


def fragment_files(
    spark: SparkSession,
    files: str,
    inserts: str,
    warehouse: str,
    round_robin: bool = False,
    fragments: int = DEFAULT_FRAGMENTS,
    run: str | None = None,
) -> DataFrame:
    """Load text files into verified range or round-robin fragments, then insert a table's rows."""
    job = (
        fragment_loads.load_round_robin if round_robin else fragment_loads.load_by_range
    )
    lines = read_ordered_lines(spark, files)
    return job(
        lines, read_table(spark, inserts), Warehouse(spark, warehouse), fragments, run
    )


def export_lookups(
    spark: SparkSession,
    files: str,
    warehouse: str,
    range_fragments: int = DEFAULT_FRAGMENTS,
    round_robin_fragments: int = DEFAULT_FRAGMENTS,
    lower: float = 1.5,
    upper: float = 3.5,
    value: float = 4.5,
    run: str | None = None,
) -> dict[str, str]:
    """Load text files into both layouts, and export a range lookup and a point lookup as text."""
    lines = read_ordered_lines(spark, files)
    output = Warehouse(spark, warehouse)
    return fragment_loads.load_and_export_lookups(
        lines,
        output,
        range_fragments,
        round_robin_fragments,
        (lower, upper),
        value,
        run,
    )


def fragment_by_range(
    spark: SparkSession,
    table: str,
    layout: str,
    fragments: int = DEFAULT_FRAGMENTS,
    column: str = "rating",
    lower: float = MIN_RATING,
    upper: float = MAX_RATING,
) -> DataFrame:
    """Partition a table into equal-width ranges of a column, and describe the fragments."""
    scheme = equal_width_scheme(fragments, column, lower, upper)
    return RangeLayout.build(
        read_table(spark, table), Table(spark, layout), scheme
    ).describe()


def fragment_round_robin(
    spark: SparkSession,
    table: str,
    layout: str,
    fragments: int = DEFAULT_FRAGMENTS,
    order: tuple[str, ...] = (),
) -> DataFrame:
    """Partition a table into evenly sized round-robin fragments, and describe them.

    Rows are assigned by ``order``, which defaults to ingestion order for a table loaded from
    files and to ``seq`` otherwise.
    """
    df, order = _read_with_order(spark, table, order)
    columns = df.drop(ARRIVAL_ORDER).columns
    return RoundRobinLayout.build(
        df, Table(spark, layout), order, fragments, columns
    ).describe()


def deal(
    spark: SparkSession, warehouse: str, table: str, fragments: int = DEFAULT_FRAGMENTS
) -> DataFrame:
    """Partition a loaded table into ``<table>_round_robin`` in ingestion order, and audit it."""
    return partition_table_round_robin(
        Warehouse(spark, warehouse), table, fragments
    ).describe()


def insert_rating(
    spark: SparkSession,
    layout: str,
    userid: int,
    movieid: int,
    rating: float,
    base: str | None = None,
) -> DataFrame:
    """Insert one rating into a layout and, if given, its base table; describe the layout."""
    rating_df = literal_frame(spark, [(userid, movieid, rating)], RATING_SCHEMA)
    target_layout = open_layout(Table(spark, layout))
    base_table = Table(spark, base) if base else None
    if isinstance(target_layout, RangeLayout):
        target_layout.insert(rating_df, base=base_table)
    else:
        target_layout.insert(rating_df, rating_df.columns, base=base_table)
    return target_layout.describe()


def look_up(
    spark: SparkSession,
    warehouse: str,
    lower: float,
    upper: float,
    export_to: str | None = None,
) -> DataFrame | str:
    """Find the ratings within a range in a warehouse's two layouts, and optionally export them."""
    matches_df = BothLayouts.open(Warehouse(spark, warehouse)).between(lower, upper)
    return matches_df if export_to is None else export_text(matches_df, export_to)


def audit_layout(
    spark: SparkSession,
    base: str,
    layout: str,
    fragments: int,
    order: tuple[str, ...] = (),
) -> DataFrame:
    """Compare a layout with its base table. Pass ``order`` if it was built with a custom order."""
    base_df, order = _read_with_order(spark, base, order)
    return audit(base_df, open_layout(Table(spark, layout)), fragments, order)


def repair_layout(
    spark: SparkSession, base: str, layout: str, order: tuple[str, ...] = ()
) -> str:
    """Rewrite the fragments of a stored layout that differ from its base table."""
    base_df, order = _read_with_order(spark, base, order)
    rewritten = repair(base_df, open_layout(Table(spark, layout)), order)
    return (
        f"rewrote the fragments {rewritten}" if rewritten else "all fragments are sound"
    )


def refragment(spark: SparkSession, layout: str, fragments: int) -> DataFrame:
    """Change the number of fragments of a stored layout, and describe the result."""
    target_layout = open_layout(Table(spark, layout))
    target_layout.refragment(fragments)
    return target_layout.describe()


def sort(spark: SparkSession, table: str, column: str, output: str) -> DataFrame:
    """Sort a table by one column and write the result to an output table."""
    return sort_table(read_table(spark, table), column, Table(spark, output))


def join(
    spark: SparkSession,
    left: str,
    right: str,
    left_key: str,
    right_key: str,
    output: str,
    suffix: str = "1",
) -> DataFrame:
    """Join two tables on one key column each and write the result to an output table."""
    input_dfs = read_table(spark, left), read_table(spark, right)
    return join_tables(*input_dfs, left_key, right_key, Table(spark, output), suffix)


def delete(spark: SparkSession, warehouse: str, requests: str) -> None:
    """Apply a table of delete requests to the movie model in a warehouse, in place."""
    delete_from_model(Warehouse(spark, warehouse), read_table(spark, requests))


def show(spark: SparkSession, table: str) -> DataFrame:
    """Show the first rows of a stored table or of Parquet files."""
    return read_table(spark, table)


def publish(
    spark: SparkSession, warehouse: str, database: str, tables: tuple[str, ...] = ()
) -> str:
    """Publish all or selected tables as views in a database of the session catalog."""
    return "\n".join(
        publish_tables(Warehouse(spark, warehouse), tables or None, database)
    )


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement that references warehouse tables by name."""
    publish_tables(Warehouse(spark, warehouse))
    return spark.sql(statement)


def merge_small_files(
    spark: SparkSession, layout: str, target_rows: int = DEFAULT_FILE_ROWS
) -> str:
    """Compact the data files in each fragment of a layout to a target row count per file."""
    compacted = compact_layout(open_layout(Table(spark, layout)), target_rows)
    return (
        f"compacted the fragments {compacted}"
        if compacted
        else "all fragments are compact"
    )


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table's small data folders. The table must have no concurrent writers."""
    Table(spark, table).compact()


def drop(spark: SparkSession, table: str) -> None:
    """Drop a stored table or layout. Its data folders become unused but are not deleted."""
    Table(spark, table).drop()


def unused_folders(spark: SparkSession, table: str) -> str:
    """List the folders a table no longer references. Only its owner may delete them."""
    return "\n".join(Table(spark, table).unused_folders())


def _read_with_order(
    spark: SparkSession, path: str, order: tuple[str, ...]
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a table and its sort columns: ``order``, else its ingestion order, else ``seq``."""
    table = Table(spark, path)
    if not order and has_arrival_order(table):
        return table.read(hidden=True), (ARRIVAL_ORDER,)
    return read_table(spark, path), order or ("seq",)
