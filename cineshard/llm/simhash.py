"""Find near-duplicates using SimHash with pigeonhole blocking (Charikar, 2002; Manku et al., 2007).

Each fingerprint is split into blocks. Two fingerprints that differ in at most ``d`` bits match on
all but at most ``d`` blocks, so they share a bucket for at least one combination of blocks. Buckets
are self-joined, candidate pairs are verified by Hamming distance, and the resulting edges are
grouped into connected components.

Exact duplicates share a fingerprint and enter the join once. Skewed buckets are split into slices,
with slice pairs distributed across tasks. Each task emits only a spanning forest of its edges,
which preserves connectivity without materializing all pairs within a large group.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.llm.arrays import chunk_slices, ranges
from cineshard.llm.frames import ROW_KEY, AliasedTable, staged
from cineshard.operators.components import label_connected_components
from cineshard.operators.sizing import estimate_partitions
from cineshard.operators.skew import salted_join

_BITS = 64
_SEED = 42
# Minimum number of blocks in a bucket key.
_MIN_KEY_BLOCKS = 3
_MAX_TABLES = 500
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_size: int = 512,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Two fingerprints (see ``fingerprint``) are connected if they differ in at most ``max_distance``
    bits. ``component_id`` is the smallest ``doc_id`` in the connected component. ``slice_size``
    bounds the work per task and does not affect the result.

    Null texts and texts without words have fingerprint 0, which is matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if all ids in the component are
    null. Empty input returns an empty result, and extra columns are ignored.
    """
    table = AliasedTable(docs)
    fingerprint_col = fingerprint(table.text_bytes(), shingle_words)
    fingerprints_df = staged(
        table.rows.select(
            table["doc_id"].alias("doc_id"), fingerprint_col.alias("fingerprint")
        )
    )
    min_ranks_df = _min_rank_per_component(
        fingerprints_df, F.col("doc_id"), max_distance, slice_size
    )
    return salted_join(fingerprints_df, min_ranks_df, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_size: int = 512,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each group in ``near_duplicate_groups``."""
    table = AliasedTable(docs)
    fingerprint_col = fingerprint(table.text_bytes(), shingle_words)
    fingerprints_df = staged(
        table.rows.select(*table.row_key(), fingerprint_col.alias("fingerprint"))
    )
    min_ranks_df = _min_rank_per_component(
        fingerprints_df, F.struct(*ROW_KEY), max_distance, slice_size
    )
    canonical_keys_df = min_ranks_df.filter(F.col("own") == F.col("first")).select(
        "first.*"
    )
    keyed_df = table.rows.select("*", *table.row_key()).dropDuplicates(ROW_KEY)
    return table.restore(keyed_df.join(canonical_keys_df, ROW_KEY, "left_semi"))


def fingerprint(text_bytes: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a non-null binary column, as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    ``shingle_words`` words (or all words of a shorter text) is joined with spaces and hashed with
    XXH64. An output bit is set if it is set in more than half of the shingle hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
            shifted_words = (
                words[start + i : start + i + _SHINGLES_PER_BATCH] for i in range(width)
            )
            digests = [
                xxhash.xxh64_digest(s, _SEED)
                for s in map(b" ".join, zip(*shifted_words))
            ]
            bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(compute_simhash(text.as_py()) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash_udf(text_bytes)


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return the bucket key bitmask for each hash table.

    Any pair within ``max_distance`` matches under at least one mask. Larger corpora use more
    blocks, and therefore more and longer keys, to keep random collisions rare.
    """
    if not 0 <= max_distance <= _BITS - _MIN_KEY_BLOCKS:
        raise ValueError(
            f"the distance must be between 0 and {_BITS - _MIN_KEY_BLOCKS}"
        )
    masks: list[int] = []
    for num_blocks in range(max_distance + _MIN_KEY_BLOCKS, _BITS + 1):
        blocks = [
            sum(1 << bit for bit in range(start, _BITS, num_blocks))
            for start in range(num_blocks)
        ]
        candidate_masks = [
            sum(key_blocks)
            for key_blocks in combinations(blocks, num_blocks - max_distance)
        ]
        if masks and len(candidate_masks) > _MAX_TABLES:
            break
        masks = candidate_masks
        if 2 ** min(mask.bit_count() for mask in masks) >= num_fingerprints:
            break
    return masks


def _min_rank_per_component(
    fingerprints_df: DataFrame, rank: Column, max_distance: int, slice_size: int
) -> DataFrame:
    """Return the minimum ``rank`` of each fingerprint (``own``) and of its component (``first``)."""
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(F.min(rank).alias("own"))
    )
    labels_df = label_connected_components(
        _build_similarity_edges(
            distinct_df.select("fingerprint"), max_distance, slice_size
        )
    )
    connected_df = staged(
        distinct_df.join(labels_df.toDF("fingerprint", "label"), "fingerprint")
    )
    component_min_df = connected_df.groupBy("label").agg(F.min("own").alias("leader"))
    rank_lookup_df = salted_join(connected_df, component_min_df, "label").select(
        "fingerprint", "leader"
    )
    return distinct_df.join(rank_lookup_df, "fingerprint", "left").select(
        "fingerprint", "own", F.coalesce("leader", "own").alias("first")
    )


def _build_similarity_edges(
    distinct_df: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Build edges that give the same connected components as all pairs within ``max_distance``."""
    masks = np.array(block_masks(max_distance, distinct_df.count()), np.uint64).view(
        np.int64
    )
    fingerprint_col = F.col("fingerprint")
    bucket_keys = [
        F.xxhash64(F.lit(mask), fingerprint_col.bitwiseAND(F.lit(mask)))
        for mask in masks.tolist()
    ]
    bucketed_df = distinct_df.repartition(
        estimate_partitions(distinct_df), fingerprint_col
    ).select(fingerprint_col, F.explode(F.array(*bucket_keys)).alias("bucket"))
    shared_buckets_df = staged(
        bucketed_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )

    candidates_df = salted_join(bucketed_df, shared_buckets_df, "bucket").withColumn(
        "slices", F.ceil(F.col("count") / slice_size)
    )
    slices_df = staged(
        candidates_df.groupBy(
            "bucket",
            "slices",
            F.pmod(F.xxhash64(fingerprint_col), "slices").alias("slice"),
        ).agg(F.collect_list(fingerprint_col).alias("members"))
    )
    left_df = slices_df.select(
        "bucket",
        F.col("members").alias("left"),
        F.col("slice").alias("row"),
        F.explode(F.sequence("slice", F.col("slices") - 1)).alias("column"),
    )
    right_df = slices_df.select(
        "bucket",
        F.col("members").alias("right"),
        F.explode(F.sequence(F.lit(0), "slice")).alias("row"),
        F.col("slice").alias("column"),
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in _find_close_pairs(batch["left"], batch["right"], max_distance):
                yield pa.record_batch(list(_spanning_forest(*pairs)), names=["a", "b"])

    slice_pairs_df = left_df.join(right_df, ["bucket", "row", "column"]).select(
        "left", "right"
    )
    return slice_pairs_df.mapInArrow(verify_candidates, "a bigint, b bigint")


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each row's two lists in bounded chunks, yielding unequal pairs within ``max_distance``."""
    left_values = left.flatten().to_numpy()
    right_values = right.values.to_numpy()
    row_indices = np.repeat(np.arange(len(left)), np.diff(left.offsets.to_numpy()))
    right_offsets = right.offsets.to_numpy()
    starts = right_offsets[row_indices]
    sizes = np.diff(right_offsets)[row_indices]
    for chunk in chunk_slices(sizes, _PAIRS_PER_BATCH):
        a = np.repeat(left_values[chunk], sizes[chunk])
        b = right_values[ranges(starts[chunk], sizes[chunk])]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
            a != b
        )
        yield a[is_match], b[is_match]


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots, (src, dst) = np.arange(len(nodes)), np.split(endpoints, 2)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    non_root = nodes != nodes[roots]
    return nodes[non_root], nodes[roots[non_root]]
