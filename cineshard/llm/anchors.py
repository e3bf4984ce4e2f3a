"""A lossless prefilter for duplicate byte windows, based on winnowing (Schleimer et al., 2003).

A window's *anchor* is the minimum hash of its k-grams. Equal windows have equal anchors, so a window
whose anchor occurs in no other text is unique. Adjacent windows usually share an anchor. Such a run
of windows is a *phrase*, and only one anchor per phrase is shuffled.
Hash collisions can cause false positives, but never a missed duplicate.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.llm.arrays import (
    iter_batch_chunks,
    byte_lengths,
    offsets_from_sizes,
    runs,
)

_WINDOWS_PER_BATCH = 1 << 15
_TEXT_BYTES_PER_BUCKET = 8 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Parallel arrays of each phrase's text index, offset in that text, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_size: int) -> "Phrases":
        """Group the ``window_size``-byte windows of each text into phrases, in document order."""
        data = b"".join(texts.to_pylist())
        offsets = offsets_from_sizes(byte_lengths(texts))
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.int64)]
        prev_anchor = None
        for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
            anchors = _window_anchors(
                data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
                window_size,
            )
            is_start = np.append(anchors[0] != prev_anchor, anchors[1:] != anchors[:-1])
            low, high = np.searchsorted(
                offsets, [batch_start, batch_start + len(anchors)]
            )
            is_start[offsets[low:high] - batch_start] = True
            start_idx = np.flatnonzero(is_start)
            prev_anchor = anchors[-1]
            starts.append(start_idx + batch_start)
            hashes.append(anchors[start_idx])
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        stops = np.minimum(
            np.append(starts, len(data))[1:], offsets[rows + 1] - window_size + 1
        )
        valid = stops > starts
        return cls(
            rows[valid],
            (starts - offsets[rows])[valid],
            (stops - starts)[valid],
            hashes[valid],
        )


def shared_anchors(texts: DataFrame, window_size: int, total_bytes: int) -> DataFrame:
    """Return ``(text_hash, anchors)`` with the anchors each text shares with a different text.

    ``texts`` has the columns ``text_hash`` and ``data``. Anchors are packed and shuffled into buckets
    of bounded size. If an anchor is already shared within an input chunk, only two witness entries
    go to its unsalted bucket and the chunk's entries are resolved in a salted one. This avoids skew
    when a passage appears in every document.
    """
    num_buckets = max(1, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET))

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, "data"):
            unique_hashes, unique_idx = np.unique(
                batch["text_hash"].to_numpy(), return_index=True
            )
            phrases = Phrases.of(batch["data"].take(unique_idx), window_size)
            anchors, text_hashes = phrases.anchors, unique_hashes[phrases.rows]
            is_shared, witness_idx = _find_shared_entries(anchors, text_hashes)
            unsalted_idx = np.concatenate([np.flatnonzero(~is_shared), witness_idx])
            entry_idx = np.concatenate([unsalted_idx, np.flatnonzero(is_shared)])
            bucket_ids = anchors[entry_idx] % num_buckets
            bucket_ids[len(unsalted_idx) :] += unique_hashes[0] % num_buckets
            bucket_ids = (bucket_ids % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            starts, entry_idx = runs(bucket_ids[order])[0], entry_idx[order]
            packed = (
                pa.array(
                    [
                        part.tobytes()
                        for part in np.split(values[entry_idx], starts)[1:]
                    ],
                    "binary",
                )
                for values in (anchors, text_hashes)
            )
            columns = [bucket_ids[order][starts].astype(np.int32), *packed]
            yield pa.record_batch(columns, names=["bucket", "anchors", "owners"])

    def find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        anchors, text_hashes = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
            for name in ("anchors", "owners")
        )
        is_shared, _ = _find_shared_entries(anchors, text_hashes)
        return pa.table(
            {"text_hash": text_hashes[is_shared], "anchor": anchors[is_shared]}
        )

    return (
        texts.select("text_hash", "data")
        .mapInArrow(partition_anchors, "bucket int, anchors binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(find_shared_in_bucket, "text_hash bigint, anchor bigint")
        .groupBy("text_hash")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def _find_shared_entries(
    anchors: np.ndarray, text_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of entries whose anchor occurs in multiple texts, and witness indices.

    The witnesses are two entries from different texts for each shared anchor.
    """
    order = np.argsort(anchors)
    same_anchor = np.diff(anchors[order]) == 0
    group_ids = offsets_from_sizes(~same_anchor)[: len(order)]
    text_changes = np.flatnonzero(same_anchor & (np.diff(text_hashes[order]) != 0))
    witness_idx = text_changes[runs(group_ids[text_changes])[0]]
    is_shared_group = np.zeros(len(order), bool)
    is_shared = np.empty(len(order), bool)
    is_shared_group[group_ids[witness_idx]] = True
    is_shared[order] = is_shared_group[group_ids]
    return is_shared, order[np.concatenate([witness_idx, witness_idx + 1])]


def _window_anchors(data: bytes, window_size: int) -> np.ndarray:
    """Return each window's minimum k-gram hash; k is a power of two near 2/3 of the window size."""
    gram_size = 1 << max(0, (2 * window_size // 3).bit_length() - 1)
    span = min(gram_size, 8)
    words = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    hashes = _mix_bits(words.astype(np.uint64))
    while span < gram_size:
        hashes = _mix_bits(hashes[:-span] * _HASH_MULTIPLIER + hashes[span:])
        span = 2 * span
    anchors, covered = hashes.view(np.int64), 1
    while step := min(covered, window_size - gram_size + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    return anchors


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
