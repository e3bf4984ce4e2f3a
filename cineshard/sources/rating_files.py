"""Headerless text files of ``userid::movieid::rating::timestamp`` lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.functions.places import encode_row_position
from cineshard.sources.scratch import saved

# The fields parsed from each line, in order, with their declared types.
_FIELD_TYPES = {"userid": "bigint", "movieid": "bigint", "rating": "double"}
RATING_COLUMNS = tuple(_FIELD_TYPES)
RATING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _FIELD_TYPES.items())

# Matches an entire valid line. Ids have at most 18 digits, so they always fit in 64 bits.
_VALID_LINE_PATTERN = r"\A\s*\d{1,18}::\d{1,18}::-?\d+(\.\d+)?::\d+\s*\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``(file_name, line)`` rows, splitting only on line feeds."""
    return _with_file_name(spark.read.text(path, lineSep="\n"))


def stream_lines(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream the files that arrive in a folder, in the same format as ``read_lines``."""
    return _with_file_name(spark.readStream.options(**options).text(path, lineSep="\n"))


def scan_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, adding a ``line_id`` that sorts by file and then by line.

    The id is a sortable struct computed without a shuffle. Its value depends on the input splits,
    but its sort order does not. Files are ordered by the code points of their paths.
    """
    uri = F.col("_metadata.file_path")
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    file_path = F.when(uri.contains("%"), decoded_uri).otherwise(uri)
    position = encode_row_position(
        F.monotonically_increasing_id(), F.col("_metadata.file_block_start"), file_path
    )
    return _with_file_name(
        spark.read.text(path, lineSep="\n"), position.alias("line_id")
    )


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Materialize ``scan_ordered_lines`` so that all downstream steps see the same ids."""
    return saved(scan_ordered_lines(spark, path))


def is_valid_line() -> Column:
    return F.col("line").rlike(_VALID_LINE_PATTERN)


def parse_line_fields() -> dict[str, Column]:
    """Return expressions for a valid line's user, movie and unrounded rating, omitting the timestamp."""
    fields = F.split("line", "::")
    return {
        name: F.get(fields, index).try_cast(dtype)
        for index, (name, dtype) in enumerate(_FIELD_TYPES.items())
    }


def parse_valid_ratings(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each valid line into ``(userid, movieid, rating)``, preceded by ``passthrough_cols``."""
    return (
        lines.filter(is_valid_line())
        .withColumns(parse_line_fields())
        .select(*passthrough_cols, *RATING_COLUMNS)
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, including blank ones."""
    return lines.filter(~is_valid_line())


def _with_file_name(text_df: DataFrame, *leading_cols: Column) -> DataFrame:
    file_name = F.col("_metadata.file_path").alias("file_name")
    return text_df.select(*leading_cols, file_name, F.col("value").alias("line"))
