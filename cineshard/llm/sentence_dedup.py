"""Deduplicate passages using a sliding window over sentences (Raffel et al., 2020).

Each span of consecutive sentences is hashed. Span hashes across the corpus are joined with their
first occurrences, and the sentences covered by any later occurrence are removed.

Sentence lengths vary widely, so ``SpanRule`` also sets character thresholds: three one-word
sentences can repeat by chance, while one very long sentence does not. Only the shortest qualifying
spans starting or ending at each sentence are needed, since together they cover all longer spans.

To handle skew, such as a passage shared by a third of all documents, hashes are pre-aggregated
before the shuffle and the join is salted. Texts are shuffled once, to join their removal intervals.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.llm.arrays import (
    iter_batch_chunks,
    merge_intervals,
    offsets_from_sizes,
    remove_intervals,
)
from cineshard.llm.frames import ROW_KEY, AliasedTable, staged
from cineshard.operators.skew import salted_join

# A sentence ends at a newline, or at terminal punctuation followed by whitespace or a capital.
_SENTENCE_END = re.compile(
    r"""[.!?。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*(?:\s+|(?=[A-ZÀ-Þ])))"""
)
_SPAN_SCHEMA = "id bigint, text_hash bigint, high bigint, low int, start int, end int, again boolean"
_DIGEST_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])
_SPAN_HASH = ["high", "low"]


@dataclass(frozen=True)
class SpanRule:
    """Minimum span size: ``sentences`` sentences and ``chars`` characters, or ``long_chars`` alone."""

    sentences: int = 3
    chars: int = 60
    long_chars: int = 120

    def __post_init__(self):
        if min(self.sentences, self.chars, self.long_chars) < 1:
            raise ValueError("a span needs at least one sentence and one character")

    def shortest_runs(self, sizes: np.ndarray) -> np.ndarray:
        """Return the stop index of the shortest span from each sentence (past the end if none)."""
        offsets = offsets_from_sizes(sizes)
        char_stops, long_stops = (
            np.searchsorted(offsets, offsets[:-1] + n)
            for n in (self.chars, self.long_chars)
        )
        return np.minimum(
            np.maximum(np.arange(len(sizes)) + self.sentences, char_stops), long_stops
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from ``text``, returning every row with its removed intervals.

    The first occurrence of a span is kept, ordered by ``doc_id`` and then by position. Spans are
    taken from the original text and compared by a 96-bit hash after whitespace normalization.
    ``removed`` lists the merged intervals as ``(start, end)`` code point offsets into the input,
    and ``n_removed`` is their total length.

    Null texts, empty texts and texts without duplicates are unchanged. Rows with the same id are
    not deduplicated against each other, and null ids sort last. Empty input returns no rows.
    """
    table = AliasedTable(docs)
    keyed_df = table.rows.select("*", *table.row_key())

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_spans(batch, rule) for batch in iter_batch_chunks(batches, "text")
        )

    spans_df = staged(
        keyed_df.select(*ROW_KEY, table.text().alias("text")).mapInArrow(
            hash_spans, _SPAN_SCHEMA
        )
    )
    duplicates_df = staged(
        spans_df.groupBy(*_SPAN_HASH)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .drop("occurrences")
    )
    removals_df = staged(
        salted_join(spans_df, duplicates_df, _SPAN_HASH)
        .filter((F.col("id") > F.col("first_id")) | F.col("again"))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.array("start", "end")).alias("cuts"))
    )

    @F.arrow_udf(
        "text string, n_removed bigint, removed array<struct<start: int, end: int>>"
    )
    def remove_spans(texts: pa.Array, interval_lists: pa.Array) -> pa.Array:
        rows = []
        for text, intervals in zip(texts, interval_lists):
            removed = (
                merge_intervals(*np.array(intervals.as_py()).T)
                if intervals.is_valid
                else []
            )
            cleaned_text = remove_intervals(text.as_py(), removed) if removed else None
            rows.append(
                (cleaned_text, sum(end - start for start, end in removed), removed)
            )
        intervals_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        fields = {
            "text": pa.string(),
            "n_removed": pa.int64(),
            "removed": intervals_type,
        }
        return pa.array(rows, pa.struct(fields))

    # Only send texts that have spans to remove to the Python worker.
    result = remove_spans(F.when(F.col("cuts").isNotNull(), table.text()), "cuts")
    return table.restore(
        keyed_df.join(removals_df, ROW_KEY, "left").withColumn("result", result),
        text=F.coalesce("result.text", table["text"]),
        n_removed=F.col("result.n_removed"),
        removed=F.col("result.removed"),
    )


def _split_sentences(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, sentence)`` with whitespace normalized. Offsets include trailing whitespace."""
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text)),
        len(text),
    ]
    for start, end in pairwise(boundaries):
        if sentence := " ".join(text[start:end].split()):
            yield start, end, sentence


def _extract_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Extract and hash the spans in a batch. ``again`` flags repeats within the same document."""
    sentence_metadata, digests = [], bytearray()
    for row, text in enumerate(batch["text"].to_pylist()):
        for start, end, sentence in _split_sentences(text):
            sentence_metadata += (row, start, end, len(sentence))
            digests += xxhash.xxh3_128_digest(sentence)
    doc_indices, starts, ends, sizes = (
        np.array(sentence_metadata, np.int32).reshape(-1, 4).T
    )

    count, indices = len(sizes), np.arange(len(sizes))
    span_starts = np.concatenate(
        [indices, count - rule.shortest_runs(sizes[::-1])[::-1]]
    )
    span_stops = np.concatenate([rule.shortest_runs(sizes), indices + 1])
    in_bounds = (span_starts >= 0) & (span_stops <= count)
    span_starts, span_stops = np.divmod(
        np.unique(span_starts[in_bounds] * (count + 1) + span_stops[in_bounds]),
        count + 1,
    )
    same_doc = doc_indices[span_starts] == doc_indices[span_stops - 1]
    span_starts, span_stops, rows = (
        span_starts[same_doc],
        span_stops[same_doc],
        doc_indices[span_starts[same_doc]],
    )

    byte_ranges = zip(
        (span_starts * _DIGEST_DTYPE.itemsize).tolist(),
        (span_stops * _DIGEST_DTYPE.itemsize).tolist(),
    )
    packed = b"".join([xxhash.xxh3_128_digest(digests[a:b]) for a, b in byte_ranges])
    high, low = (
        np.frombuffer(packed, _DIGEST_DTYPE)[field].copy() for field in _SPAN_HASH
    )
    order = np.argsort(high, kind="stable")
    is_repeat = np.zeros(len(rows), bool)
    is_repeat[order[1:]] = np.all(
        [np.diff(values[order]) == 0 for values in (high, low, rows)], axis=0
    )
    span_columns = {
        "high": high,
        "low": low,
        "start": starts[span_starts],
        "end": ends[span_stops - 1],
    }
    return pa.record_batch(
        {key: batch[key].take(rows) for key in ROW_KEY}
        | span_columns
        | {"again": is_repeat}
    )
