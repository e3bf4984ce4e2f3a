import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cineshard.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_bins_by_swapping,
)
from cineshard.llm.queries import TOKENIZER_FILE
from cineshard.llm.tokens import TOKEN_DTYPE, token_pieces
from cineshard.sources.literals import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def validate_and_group_sequences(rows, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    edge_case_text = "It's ΟΔΟΣ e ́x İ 12.5<|endoftext|>a \u0085 ​ we'RE   "
    rng = np.random.default_rng(0)
    fragments = [*"aSé7 .,!$)'\u0301", "'ll", "<|endoftext|>"]
    random_rows = [
        (size, "".join(rng.choice(fragments, size % 30))) for size in range(2, 600)
    ]
    rows = [(1, edge_case_text), *random_rows, *EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for piece, start in enumerate(range(0, len(ids), 100)):
            piece_tokens = ids[start : start + 100]
            expected[doc_id, piece, start, len(piece_tokens), piece_tokens] += 1
    docs = with_conflicting_columns(documents(spark, rows), "piece")
    actual = token_pieces(docs, tokenizer_path(name), 100, 1, by_word).collect()
    assert (
        Counter((*row[:4], tuple(np.frombuffer(row[4], TOKEN_DTYPE))) for row in actual)
        == expected
    )


def test_sequences_round_trip_with_low_packing_overhead(spark):
    docs = documents(spark, [(n, generate_text(n, n % 17)) for n in range(300)])
    packed_df = pack_pieces(
        token_pieces(docs, tokenizer_path(), 256, 1, True), 256, group_pieces=150
    )
    rows = packed_df.collect()
    sequences = validate_and_group_sequences(rows, 256)
    assert len(sequences) <= 1.06 * sum(row.length for row in rows) / 256
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.token_ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_handles_edge_case_lengths_and_conflicting_columns(spark):
    lengths = [5] * 20 + [0, 0, 10, None, -1, 11]
    pieces = literal_frame(spark, [(length,) for length in lengths], "length bigint")
    rows = pack_pieces(with_conflicting_columns(pieces, "offset"), 10).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert {row.length for row in rows if row.sequence_id is None} == {None, -1, 11}
    assert (
        len(
            validate_and_group_sequences(
                [row for row in rows if row.sequence_id is not None], 10
            )
        )
        == 11
    )
    assert_columns_preserved(rows)


def test_swapping_uses_fewer_bins_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (
        len(initial_bins),
        len(reduce_bins_by_swapping(initial_bins, lengths, 10)),
    ) == (3, 2)

    lengths = np.random.default_rng(0).integers(200, 500, 900)
    initial_bins = best_fit_decreasing(lengths, 1000)
    assert (
        len(reduce_bins_by_swapping(initial_bins, lengths, 1000))
        <= len(initial_bins) - 5
    )


def test_swapping_continues_past_many_bins_with_no_improving_swap():
    lengths = np.array([60] * 100 + [45, 50, 45, 50])
    initial_bins = [[piece] for piece in range(100)] + [[100, 101], [102, 103]]
    bins = reduce_bins_by_swapping(initial_bins, lengths, 100)
    assert max(lengths[members].sum() for members in bins) == 100


def test_merges_underfull_bins_across_groups(spark):
    pieces = literal_frame(spark, [(10,)] * 400, "length bigint")
    rows = pack_pieces(pieces, 100, group_pieces=70).collect()
    assert len(rows) == 400 and len(validate_and_group_sequences(rows, 100)) == 40


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=40))
def test_swapping_preserves_pieces_and_never_decreases_squared_fill(values):
    lengths = np.array(values)
    bins = reduce_bins_by_swapping(
        [[piece] for piece in range(len(values))], lengths, 30
    )
    fills = np.array([lengths[members].sum() for members in bins])
    assert sorted(sum(bins, [])) == list(range(len(values)))
    assert fills.max() <= 30 and (fills**2).sum() >= (lengths**2).sum()
