"""Sequence packing with best-fit decreasing and swap-based local search (Loh et al., 2008).

Pieces are hash-partitioned into groups of bounded size, each a random sample of the corpus, and
each group is packed in its own task. Best-fit decreasing gives the initial packing. Local search
then moves pieces between underfull bins, or swaps them one for one or two for one, whenever that
increases the sum of squared fills. This shifts load to the fuller bins until light bins are empty.
The remaining underfull bins are then sorted by fill, regrouped and searched again.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cineshard.llm.arrays import offsets_from_sizes
from cineshard.llm.frames import AliasedTable, staged
from cineshard.operators.ordering import POSITION, add_row_numbers

_SENTINEL_PIECE = -1
_PLACEMENT_SCHEMA = (
    "row bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"
)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = 32_768
) -> DataFrame:
    """Pack rows into sequences by their ``length`` column, adding ``sequence_id`` and ``offset``.

    A sequence's pieces are contiguous from offset 0, with a total length of at most ``capacity``.
    Sequence ids have gaps. Each task packs about ``group_pieces`` lengths, without the other columns.

    Duplicate rows and equal lengths are separate pieces. Rows whose length is null, negative or
    above the capacity cannot be packed and get nulls. Empty input gives an empty result.
    """
    if capacity < 1 or group_pieces < 1:
        raise ValueError("the capacity and the size of a group must be positive")
    table = AliasedTable(pieces)
    indexed_df = staged(table.rows.withColumn("row", F.monotonically_increasing_id()))
    num_groups = max(1, math.ceil(indexed_df.count() / group_pieces))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        lengths = group["length"].to_numpy()
        bins = reduce_bins_by_swapping(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        return _build_placements(
            group, bins, np.arange(len(bins)) * num_groups + key[0].as_py()
        )

    placements = (
        indexed_df.select("row", table["length"].cast("bigint").alias("length"))
        .filter(F.col("length").between(0, capacity))
        .withColumn("group", F.pmod(F.xxhash64("row"), F.lit(num_groups)).cast("int"))
        .repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )
    if num_groups > 1:
        placements = _swap_across_groups(staged(placements), capacity, group_pieces)
    return table.restore(
        indexed_df.join(placements, "row", "left"), ["sequence_id", "offset"]
    )


def _swap_across_groups(
    placements: DataFrame, capacity: int, group_pieces: int
) -> DataFrame:
    """Repeatedly regroup the underfull bins and rerun the local search.

    Stops when the packing is optimal, one task has searched all underfull bins, or a pass frees none.
    """

    def swap_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("row", "ascending")])
        bin_ids, bin_starts = np.unique(
            group["sequence_id"].to_numpy(), return_index=True
        )
        initial_bins = [
            members.tolist()
            for members in np.split(np.arange(len(group)), bin_starts[1:])
        ]
        bins = reduce_bins_by_swapping(
            initial_bins, group["length"].to_numpy(), capacity
        )
        return _build_placements(group, bins, bin_ids[: len(bins)])

    is_underfull = F.col("fill") < capacity
    prev_num_bins = math.inf
    bin_start = F.min(POSITION).over(Window.partitionBy("sequence_id"))
    while True:
        num_bins, num_tokens = placements.agg(
            F.count_distinct("sequence_id"), F.sum("length")
        ).first()
        if num_bins >= prev_num_bins or (num_bins - 1) * capacity < (num_tokens or 1):
            return placements
        underfull_df, num_pieces = add_row_numbers(
            placements.filter(is_underfull), ["fill", "sequence_id"]
        )
        num_groups = math.ceil(num_pieces / group_pieces)
        repacked = (
            underfull_df.withColumn(
                "group", F.floor(bin_start / group_pieces).cast("int")
            )
            .repartitionById(num_groups, "group")
            .groupBy("group")
            .applyInArrow(swap_group, _PLACEMENT_SCHEMA)
        )
        placements = staged(placements.filter(~is_underfull).unionByName(repacked))
        prev_num_bins = num_bins
        if num_groups == 1:
            return placements


def _build_placements(
    group: pa.Table, bins: Sequence[Sequence[int]], bin_ids: np.ndarray
) -> pa.Table:
    """Return each piece in ``group`` with its bin's id and fill, and its offset within the bin."""
    order = np.concatenate(bins)
    sizes = [len(members) for members in bins]
    lengths = group["length"].to_numpy()[order]
    piece_offsets = offsets_from_sizes(lengths)
    bin_offsets = piece_offsets[offsets_from_sizes(sizes)]
    return pa.table(
        {
            "row": group["row"].take(order),
            "length": lengths,
            "sequence_id": np.repeat(bin_ids, sizes),
            "offset": piece_offsets[:-1] - np.repeat(bin_offsets[:-1], sizes),
            "fill": np.repeat(np.diff(bin_offsets), sizes),
        }
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``(sequence_id, token_ids, doc_ids, offsets)`` training rows from packed ``token_pieces``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Return bins of piece indices, placing pieces longest first into the fullest bin they fit."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        position = bisect_left(bins_by_free_space, (length, 0))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = bins_by_free_space.pop(position)
        bins[bin_id].append(piece)
        insort(bins_by_free_space, (free_space - length, bin_id))
    return bins


def reduce_bins_by_swapping(
    bins: Sequence[Sequence[int]], lengths: np.ndarray, capacity: int
) -> list[list[int]]:
    """Repack the pieces into the same number of bins or fewer using local search.

    Stops when the total free space is less than one bin's capacity, so the packing is optimal,
    or when a sweep over all underfull bins finds no improving swap.
    """
    search = _SwapSearch(bins, lengths, capacity)
    while not search.is_optimal():
        if not search.sweep():
            break
    return [members for members in search.bins if members]


class _SwapSearch:
    """Local search that swaps *subsets* of zero, one or two pieces between bins."""

    def __init__(
        self, bins: Sequence[Sequence[int]], lengths: np.ndarray, capacity: int
    ):
        self.bins = [list(members) for members in bins]
        self.lengths = lengths.tolist()
        self.capacity = capacity
        self.fills = np.array(
            [lengths[members].sum() for members in self.bins], np.int64
        )
        self.homes = np.empty(len(lengths), np.int64)
        for bin_id, members in enumerate(self.bins):
            self.homes[members] = bin_id

    def is_optimal(self) -> bool:
        return (
            np.count_nonzero(self.fills) * self.capacity - self.fills.sum()
            < self.capacity
        )

    def sweep(self) -> bool:
        """Apply improving swaps to underfull bins, lightest first. Return whether any bin changed."""
        underfull = np.flatnonzero((self.fills > 0) & (self.fills < self.capacity))
        candidates = np.array(
            [(bin_id, *subset) for bin_id in underfull for subset in self._lots(bin_id)]
        )
        changed = False
        for source in underfull[np.argsort(self.fills[underfull], kind="stable")]:
            while self.fills[source] and self._exchange(source, candidates):
                candidates = self._still_open(candidates)
                changed = True
            if self.is_optimal():
                break
        return changed

    def _lots(self, bin_id: int) -> list[tuple[int, int, int]]:
        """Return a bin's subsets as sorted ``(length, piece, piece)`` tuples, one per total length."""
        by_length: dict[int, list[int]] = {}
        for piece in self.bins[bin_id]:
            by_length.setdefault(self.lengths[piece], []).append(piece)
        pieces = [piece for group in by_length.values() for piece in group[:2]]
        subsets = {
            self.lengths[a] + self.lengths[b]: (a, b)
            for a, b in combinations(pieces, 2)
        }
        subsets |= {
            length: (group[0], _SENTINEL_PIECE) for length, group in by_length.items()
        }
        subsets[0] = (_SENTINEL_PIECE, _SENTINEL_PIECE)
        return sorted((length, *subset) for length, subset in subsets.items())

    def _exchange(self, source: int, candidates: np.ndarray) -> bool:
        """Apply the best improving swap that lowers the fill of ``source``; return False if none."""
        subsets, (targets, candidate_lengths) = (
            np.array(self._lots(source)),
            candidates.T[:2],
        )
        free_space = self.capacity - self.fills[targets]
        subset_idx = (
            np.searchsorted(subsets[:, 0], candidate_lengths + free_space, side="right")
            - 1
        )
        deltas = subsets[subset_idx, 0] - candidate_lengths
        gains = deltas * (self.fills[targets] + deltas - self.fills[source])
        gains[(deltas <= 0) | (targets == source)] = 0
        if gains.max(initial=0) <= 0:
            return False
        best = gains.argmax()
        self._hand_over(subsets[subset_idx[best], 1:], source, targets[best])
        self._hand_over(candidates[best, 2:], targets[best], source)
        return True

    def _hand_over(self, subset: np.ndarray, source: int, target: int) -> None:
        for piece in subset[subset != _SENTINEL_PIECE].tolist():
            self.bins[source].remove(piece)
            self.bins[target].append(piece)
            self.fills[source] -= self.lengths[piece]
            self.fills[target] += self.lengths[piece]
            self.homes[piece] = target

    def _still_open(self, candidates: np.ndarray) -> np.ndarray:
        """Return the swap candidates whose bin is still underfull and whose pieces have not moved."""
        targets = candidates[:, 0]
        pieces = candidates[:, 2:]
        unmoved = (
            (pieces == _SENTINEL_PIECE) | (self.homes[pieces] == targets[:, None])
        ).all(axis=1)
        return candidates[
            unmoved & (self.fills[targets] > 0) & (self.fills[targets] < self.capacity)
        ]
