"""Exact substring deduplication (Lee et al., 2022) by prefix doubling (Manber and Myers, 1993).

Two suffixes that share their first ``min_bytes`` bytes start a duplicate *window*. These are found
by sorting positions on a rank pair (the rank at the position and the rank at a given offset) and
then reranking. The offset doubles in each iteration. A position is pruned once its rank occurs in
only one document (Dementiev et al., 2008), and sorting stops at prefix length ``min_bytes``.

Three lossless optimizations exclude most bytes from these sorts:

* Only the first of a set of identical texts is processed. The others are removed entirely.
* A window is unique if its anchor (see ``anchors``) occurs in no other text.
* The remainder is parsed into overlapping phrases, and only the first occurrence of each is sorted,
  as in prefix-free parsing (Boucher et al., 2019). Later occurrences are removed entirely.

Identical windows have identical anchors, so phrases are partitioned by anchor once. Every doubling
iteration reuses that partitioning: it sorts and may spill, but does not shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cineshard.llm.anchors import Phrases, shared_anchors
from cineshard.llm.arrays import iter_batch_chunks, merge_intervals, remove_intervals
from cineshard.llm.frames import ROW_KEY, AliasedTable, staged
from cineshard.operators.skew import find_hot_keys

# Prefixes of up to this many bytes are used directly as the initial rank.
_SEED_BYTES = 16
_WINDOWS_PER_TASK = 2_000_000
_SEGMENT_SCHEMA = "id bigint, text_hash bigint, start int, data binary"


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Deduplicate substrings, adding ``kept``, ``removed`` and ``n_removed`` to every row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs in the input text of a smaller ``doc_id``. ``removed`` lists the merged intervals as
    ``(start, end)``. ``kept`` is binary because a removal may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are kept in full.
    Duplicates within a document, or between rows with the same id, are ignored. Null ids sort last.
    Empty input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string must have at least one byte")
    table = AliasedTable(docs)
    keyed_df = table.rows.select("*", *table.row_key())
    texts_df = keyed_df.select(*ROW_KEY, table.text_bytes().alias("data"))
    texts_df = texts_df.filter(F.length("data") >= min_bytes)

    canonical_df = staged(
        texts_df.groupBy(
            F.unhex(F.sha2("data", 256)), "text_hash", _window_count(min_bytes)
        )
        .agg(F.min("id").alias("id"), F.sum(F.length("data")).alias("all_bytes"))
        .select(*ROW_KEY, "windows", "all_bytes")
    )
    segments_df = staged(_find_candidate_segments(texts_df, canonical_df, min_bytes))
    phrases_df = _deduplicate_phrases(segments_df, min_bytes)
    duplicates_df = staged(repeated_windows(phrases_df, min_bytes))

    # All windows start marked for removal. Each step overrides the previous one on its intervals.
    mark_dfs = [
        _build_interval_marks(canonical_df, F.lit(0), F.col("windows"), -1),
        _build_interval_marks(segments_df, F.col("start"), _window_count(min_bytes), 1),
        _build_interval_marks(phrases_df, F.col("start"), F.col("windows"), -1),
        _build_interval_marks(duplicates_df, F.col("start"), F.col("windows"), 1),
    ]
    marks_df = (
        reduce(DataFrame.union, mark_dfs)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("mark").alias("marks"))
    )
    result = _remove_marked_bytes(table.text_bytes(), F.flatten("marks"), min_bytes)
    cleaned_df = (
        keyed_df.join(marks_df, ROW_KEY, "left")
        .withColumn("result", result)
        .select("*", "result.*")
    )
    return table.restore(cleaned_df, ["kept", "removed", "n_removed"])


def repeated_windows(phrases_df: DataFrame, width: int) -> DataFrame:
    """Return ``(start, windows)`` runs of windows that also occur in a phrase with a smaller id."""
    prefix_lengths = [width, math.ceil(width / 2)]
    while prefix_lengths[-1] > _SEED_BYTES:
        prefix_lengths.append(math.ceil(prefix_lengths[-1] / 2))
    offsets = [
        longer - shorter for shorter, longer in pairwise(reversed(prefix_lengths))
    ]

    num_windows = phrases_df.agg(F.sum("windows")).first()[0] or 0
    parallelism = phrases_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = phrases_df.repartition(
        max(parallelism, num_windows // _WINDOWS_PER_TASK), "anchor"
    )
    pairs_df = _seed_pairs(
        _keep_shared_keys(partitioned_df, "anchor"), prefix_lengths[-1], offsets
    )
    for offset in offsets[1:]:
        pairs_df = _pair_ranks_at_offset(_rerank_pairs(pairs_df), offset)

    first_id = F.min("id").over(Window.partitionBy("anchor", "rank", "ahead"))
    duplicates_df = pairs_df.withColumn("first_id", first_id).filter(
        F.col("id") > F.col("first_id")
    )
    window_spec = Window.partitionBy("anchor", *ROW_KEY).orderBy("position")
    return (
        duplicates_df.withColumn(
            "run", F.col("position") - F.dense_rank().over(window_spec)
        )
        .groupBy("anchor", *ROW_KEY, "run")
        .agg(F.min("position").alias("start"), F.max("position").alias("last"))
        .select(
            *ROW_KEY, "start", (F.col("last") - F.col("start") + 1).alias("windows")
        )
    )


def _seed_pairs(
    phrases_df: DataFrame, seed_bytes: int, offsets: Sequence[int]
) -> DataFrame:
    """Build the initial rank pairs, only at the positions needed to rank a full window."""
    shifts, phrase_pos = {0}, F.col("place")
    for offset in offsets[1:]:
        shifts |= {shift + offset for shift in shifts}
    is_needed = reduce(
        or_, ((phrase_pos - shift).between(0, F.col("windows") - 1) for shift in shifts)
    )
    positions = F.sequence(F.lit(0), F.length("data") - seed_bytes - offsets[0])
    return (
        phrases_df.withColumn("place", F.explode(positions))
        .filter(is_needed)
        .select(
            "anchor",
            *ROW_KEY,
            (F.col("start") + phrase_pos).alias("position"),
            F.substring("data", phrase_pos + 1, seed_bytes).alias("rank"),
            F.substring("data", phrase_pos + offsets[0] + 1, seed_bytes).alias("ahead"),
        )
    )


def _rerank_pairs(pairs_df: DataFrame) -> DataFrame:
    """Assign a dense rank to each rank pair, pruning pairs that occur under only one id."""
    rank = F.dense_rank().over(Window.partitionBy("anchor").orderBy("rank", "ahead"))
    shared_pairs_df = _keep_shared_keys(pairs_df, "anchor", "rank", "ahead")
    return shared_pairs_df.select("anchor", *ROW_KEY, "position", rank.alias("rank"))


def _pair_ranks_at_offset(ranked_df: DataFrame, offset: int) -> DataFrame:
    """Add the rank ``offset`` bytes ahead. If it was pruned, the pair is unique too and is dropped."""
    window_spec = (
        Window.partitionBy("anchor", *ROW_KEY)
        .orderBy("position")
        .rangeBetween(offset, offset)
    )
    return ranked_df.withColumn("ahead", F.min("rank").over(window_spec)).filter(
        F.col("ahead").isNotNull()
    )


def _keep_shared_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep the rows whose key occurs under more than one id."""
    window_spec = Window.partitionBy(*key_cols)
    has_multiple_ids = F.min("id").over(window_spec) < F.max("id").over(window_spec)
    return (
        df.withColumn("contested", has_multiple_ids)
        .filter("contested")
        .drop("contested")
    )


def _find_candidate_segments(
    texts_df: DataFrame, canonical_df: DataFrame, width: int
) -> DataFrame:
    """Find the maximal segments of the canonical texts in which every window has a shared anchor."""
    total_bytes = canonical_df.agg(F.sum("all_bytes")).first()[0] or 0
    anchors_df = staged(
        shared_anchors(texts_df, width, total_bytes).join(canonical_df, "text_hash")
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, "data"):
            phrases = Phrases.of(batch["data"], width)
            is_candidate = np.asarray(
                pc.is_in(phrases.anchors, batch["anchors"].flatten())
            )
            rows, starts, window_counts, _ = (
                values[is_candidate] for values in phrases
            )
            is_segment_start = np.ones(len(rows), bool)
            is_segment_start[1:] = (np.diff(rows) != 0) | (
                np.diff(starts) != window_counts[:-1]
            )
            merged_counts = np.add.reduceat(
                window_counts, np.flatnonzero(is_segment_start)
            )
            yield _slice_segments(
                batch,
                rows[is_segment_start],
                starts[is_segment_start],
                merged_counts + width - 1,
            )

    candidates_df = texts_df.dropDuplicates(ROW_KEY).join(anchors_df, ROW_KEY)
    full_texts_df = candidates_df.select(
        *ROW_KEY, F.lit(0).alias("start"), "data", "anchors"
    )
    return full_texts_df.mapInArrow(extract_segments, _SEGMENT_SCHEMA)


def _deduplicate_phrases(segments_df: DataFrame, width: int) -> DataFrame:
    """Parse segments into phrases, keep each under its smallest id, and split skewed anchors.

    Spark deduplicates within each input partition before the shuffle. If too many distinct phrases
    still share an anchor, each of their windows becomes its own anchor to avoid overloading a task.
    """

    def parse_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, "data"):
            rows, starts, window_counts, anchors = Phrases.of(batch["data"], width)
            phrase_batch = _slice_segments(
                batch, rows, starts, window_counts + width - 1
            )
            yield phrase_batch.append_column("anchor", pa.array(anchors))

    def keep_first_occurrences(df: DataFrame) -> DataFrame:
        occurrence_rank = F.rank().over(
            Window.partitionBy("anchor", "data").orderBy("id")
        )
        deduped_df = df.withColumn("copy", occurrence_rank).filter(F.col("copy") == 1)
        return staged(
            deduped_df.select(*ROW_KEY, "start", "data", "anchor", _window_count(width))
        )

    phrases_df = keep_first_occurrences(
        segments_df.mapInArrow(parse_phrases, f"{_SEGMENT_SCHEMA}, anchor bigint")
    )
    hot_keys = find_hot_keys(phrases_df, "anchor")
    if not hot_keys:
        return phrases_df
    phrase_pos = F.col("place")
    window_bytes = F.substring("data", F.col("place") + 1, width)
    hot_windows_df = (
        phrases_df.filter(hot_keys.is_hot())
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .withColumns(
            {
                "start": F.col("start") + phrase_pos,
                "anchor": F.xxhash64(window_bytes),
                "data": window_bytes,
            }
        )
    )
    return phrases_df.filter(~hot_keys.is_hot()).union(
        keep_first_occurrences(hot_windows_df)
    )


def _slice_segments(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Slice the segments in ``batch``, preserving row keys and document-relative offsets."""
    data = batch["data"].to_pylist()
    slices = zip(rows.tolist(), starts.tolist(), sizes.tolist())
    columns = {
        "start": (batch["start"].to_numpy()[rows] + starts).astype(np.int32),
        "data": pa.array(
            [data[row][start : start + size] for row, start, size in slices], "binary"
        ),
    }
    return pa.record_batch({key: batch[key].take(rows) for key in ROW_KEY} | columns)


def _window_count(width: int) -> Column:
    return (F.length("data") - width + 1).alias("windows")


def _build_interval_marks(
    df: DataFrame, start: Column, num_windows: Column, delta: int
) -> DataFrame:
    return df.select(
        *ROW_KEY, F.array(start, start + num_windows, F.lit(delta)).alias("mark")
    )


def _remove_marked_bytes(data: Column, marks: Column, width: int) -> Column:
    """Sum each text's interval deltas and remove the bytes of windows still marked for removal."""

    def get_removed_intervals(
        size: int, row_marks: pa.ListScalar
    ) -> list[tuple[int, int]]:
        if not row_marks.is_valid:
            return [(0, size)] if size >= width else []
        start, stop, delta = (
            np.append(row_marks.values, [0, size - width + 1, 1]).reshape(-1, 3).T
        )
        boundaries, event_indices = np.unique(
            np.concatenate([start, stop]), return_inverse=True
        )
        removed_indices = np.flatnonzero(
            np.bincount(event_indices, np.concatenate([delta, -delta])).cumsum() > 0
        )
        return merge_intervals(
            boundaries[removed_indices], boundaries[removed_indices + 1] + width - 1
        )

    @F.arrow_udf(
        "kept binary, removed array<struct<start: int, end: int>>, n_removed bigint"
    )
    def remove_bytes(texts: pa.Array, all_marks: pa.Array) -> pa.Array:
        rows = []
        for text, row_marks in zip((value.as_py() for value in texts), all_marks):
            removed = get_removed_intervals(len(text), row_marks)
            cleaned_text = remove_intervals(text, removed)
            rows.append((cleaned_text, removed, len(text) - len(cleaned_text)))
        intervals_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        fields = {
            "kept": pa.binary(),
            "removed": intervals_type,
            "n_removed": pa.int64(),
        }
        return pa.array(rows, pa.struct(fields))

    return remove_bytes(data, marks)
