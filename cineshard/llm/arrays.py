"""NumPy and Arrow helpers that run inside Spark tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of about this size, regardless of Spark's Arrow batch size.
CHUNK_BYTES = 4 << 20


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, max_end, side="right")))
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split ``texts``, which must not contain nulls, into chunks of bounded size."""
    return (texts[chunk] for chunk in chunk_slices(byte_lengths(texts), CHUNK_BYTES))


def iter_batch_chunks(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by the byte size of the non-null text ``column``."""
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch[column]), CHUNK_BYTES):
            yield batch[chunk]


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            max_ends[np.append(gaps, -1)].tolist(),
        )
    )


def remove_intervals(
    text: str | bytes, intervals: list[tuple[int, int]]
) -> str | bytes:
    """Return ``text`` with the given sorted, disjoint intervals removed."""
    bounds = [0, *(bound for interval in intervals for bound in interval), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )


class Words(NamedTuple):
    """Dictionary-encoded words from texts split on ASCII whitespace."""

    distinct: pa.Array
    # For each word in document order: its index in ``distinct`` and the index of its source text.
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(non_empty).dictionary_encode()
        text_idx = np.repeat(
            np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_idx[np.asarray(non_empty)],
        )
