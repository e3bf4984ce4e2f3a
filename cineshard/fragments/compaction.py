"""Compacts the small files that inserts create in range and round-robin layouts.

A row's output file is determined by its source file and row index. This needs one shuffle and no
sort, splits large fragments and heavily duplicated rows evenly, and is deterministic across task
retries.
"""

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cineshard.fragments.layout import FRAGMENT, Layout
from cineshard.functions.columns import named, require_unused_names
from cineshard.functions.numbers import number_array
from cineshard.sources.scratch import saved, scratch_scope

DEFAULT_FILE_ROWS = 1_000_000
FILE_NUMBER = "file_number"


def compact_layout(layout: Layout, target_rows: int = DEFAULT_FILE_ROWS) -> list[int]:
    """Compact each fragment of n rows to at most ceil(n / target) files, none over twice the target.

    Returns the fragments that changed. Fragments within these limits are skipped, as are folders
    of full files, so mostly rows inserted since the last compaction are rewritten. The commit is
    atomic and preserves rows, range bounds, the round-robin position and the batch history.
    """
    if target_rows < 1:
        raise ValueError(f"a file must have room for a row, not {target_rows!r}")
    table = layout.table
    table.finish_last_change()
    with scratch_scope(table.spark):
        file_sizes_df = _file_sizes(layout)
        selected_folders = _folders_to_compact(file_sizes_df, target_rows)
        if selected_folders:
            compacted_df = _repartition_for_compaction(
                layout, file_sizes_df, selected_folders, target_rows
            )
            table.rewrite(compacted_df, [folder.folder for folder in selected_folders])
    return sorted({folder[FRAGMENT] for folder in selected_folders})


def with_file_numbers(layout: Layout) -> DataFrame:
    """Return the stored rows with ``file_number``, their file's zero-based index in its fragment."""
    require_unused_names(layout.columns, [FILE_NUMBER])
    file_number = F.row_number().over(Window.partitionBy(FRAGMENT).orderBy("file")) - 1
    file_numbers_df = _file_sizes(layout).select("file", file_number.alias(FILE_NUMBER))
    df = _read_with_file_metadata(layout, layout.table.folders())
    return df.join(file_numbers_df, "file").select(FILE_NUMBER, "stored.*")


def _read_with_file_metadata(layout: Layout, folders: list[str]) -> DataFrame:
    """Read rows as ``(file, index, stored)``. The struct avoids column name collisions."""
    df = layout.table.read(folders, hidden=True)
    file_path, row_index = F.lit(""), F.lit(0)
    if folders:
        metadata = df.metadataColumn("_metadata")
        file_path = metadata["file_path"]
        row_index = metadata["row_index"]
    row_struct = F.struct(*map(named, df.columns))
    return df.select(
        file_path.alias("file"), row_index.alias("index"), row_struct.alias("stored")
    )


def _file_sizes(layout: Layout) -> DataFrame:
    """Return ``(fragment, file, rows, folder)`` per data file, without reading any data columns."""
    df = _read_with_file_metadata(layout, layout.table.folders())
    folder = F.substring_index(F.substring_index("file", "/", -3), "/", 2)
    file_sizes_df = df.groupBy(f"stored.{FRAGMENT}", "file").agg(
        F.count("*").alias("rows")
    )
    return saved(file_sizes_df.withColumn("folder", folder))


def _folders_to_compact(file_sizes_df: DataFrame, target_rows: int) -> list[Row]:
    """Return the folders with undersized or oversized files in fragments that exceed the limits."""
    folder_stats = (
        file_sizes_df.groupBy(FRAGMENT, "folder")
        .agg(
            F.count("*").alias("files"),
            F.sum("rows").alias("rows"),
            (F.min("rows") < target_rows).alias("too_small"),
            (F.max("rows") > 2 * target_rows).alias("too_large"),
        )
        .collect()
    )
    file_counts = _sum_by_fragment(folder_stats, "files")
    row_counts = _sum_by_fragment(folder_stats, "rows")
    fragments_to_compact = {
        i
        for i in file_counts
        if file_counts[i] > math.ceil(row_counts[i] / target_rows)
    }
    fragments_to_compact |= {
        folder[FRAGMENT] for folder in folder_stats if folder.too_large
    }
    return [
        f
        for f in folder_stats
        if f[FRAGMENT] in fragments_to_compact and (f.too_small or f.too_large)
    ]


def _repartition_for_compaction(
    layout: Layout, file_sizes_df: DataFrame, folder_stats: list[Row], target_rows: int
) -> DataFrame:
    """Repartition the rows of the selected folders into one partition per output file.

    The file count is rounded down so that the files are full and need no further compaction.
    """
    rows_by_fragment = _sum_by_fragment(folder_stats, "rows")
    folders = [folder.folder for folder in folder_stats]
    row_counts = [
        rows_by_fragment[fragment] for fragment in range(max(rows_by_fragment) + 1)
    ]
    file_counts = [max(count // target_rows, min(count, 1)) for count in row_counts]

    def get_for_fragment(values: list[int]) -> Column:
        return F.get(number_array(values), F.col(f"stored.{FRAGMENT}"))

    row_offset = F.sum("rows").over(
        Window.partitionBy(FRAGMENT).orderBy("file")
    ) - F.col("rows")
    offsets_df = file_sizes_df.filter(F.col("folder").isin(folders)).select(
        "file", row_offset.alias("start")
    )
    row_position = F.col("start") + F.col("index")
    output_file_index = F.call_function(
        "div",
        row_position * get_for_fragment(file_counts),
        get_for_fragment(row_counts),
    )
    partition_id = get_for_fragment([0, *accumulate(file_counts)]) + output_file_index
    return (
        _read_with_file_metadata(layout, folders)
        .join(offsets_df, "file")
        .select("stored", partition_id.cast("int").alias("task"))
        .repartitionById(sum(file_counts), "task")
        .select("stored.*")
    )


def _sum_by_fragment(folder_stats: list[Row], metric: str) -> Counter:
    totals: Counter = Counter()
    for folder in folder_stats:
        totals[folder[FRAGMENT]] += folder[metric]
    return totals
