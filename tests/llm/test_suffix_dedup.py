import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cineshard.llm.anchors import Phrases
from cineshard.llm.queries import without_repeated_substrings
from cineshard.llm.suffix_dedup import remove_repeated_substrings, repeated_windows
from cineshard.sources.literals import literal_frame
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_near_duplicate,
    generate_text,
    ranked,
    with_conflicting_columns,
)


def brute_force_dedup(rows, width):
    """Compute ``(doc_id, kept bytes, removed spans)`` using a dictionary lookup for every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    results = []
    for doc_id, data in sorted(texts, key=lambda row: ranked(row[0])):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + width], doc_id)
                != doc_id
            ):
                removed_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                kept_bytes,
                tuple(match.span() for match in re.finditer(b"x+", removed_mask)),
            )
        )
    return Counter(results)


def outcome(rows):
    return Counter(
        (row.doc_id, row.kept, tuple(map(tuple, row.removed))) for row in rows
    )


def test_handles_duplicates_shared_passages_and_edge_case_rows(spark):
    texts = [
        make_near_duplicate(generate_text(n % 7), n, edits=n % 4) for n in range(40)
    ]
    texts += ["<" + generate_text(99)[:size] + ">" for size in (60, 48, 49, 50)]
    texts += [
        generate_text(98)[:30],
        generate_text(98)[30:60],
        generate_text(98)[:60],
        "é" * 40,
        "ũ" + "é" * 30,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows), "kept")
    ).collect()
    assert outcome(actual) == brute_force_dedup(rows, 50)
    assert_columns_preserved(actual)


@pytest.mark.parametrize("width", [3, 50, 131])
def test_handles_skewed_anchors_at_any_width(strained, width):
    rng = random.Random(width)
    fragments = ["=" * (width - 2), "ab" * (width // 3), *"cdefgh"]
    rows = [
        (n // 2, "".join(rng.choices(fragments, k=rng.randint(0, 24))))
        for n in range(150)
    ]
    actual = remove_repeated_substrings(documents(strained, rows), width).collect()
    assert outcome(actual) == brute_force_dedup(rows, width)


def test_query_matches_brute_force(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    expected = Counter()
    for doc_id, kept_bytes, spans in brute_force_dedup(rows, 50):
        n_removed = sum(end - start for start, end in spans)
        expected[
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ] += 1
    assert to_multiset(without_repeated_substrings(spark, small_dir)) == expected


def test_all_doubling_steps_share_one_shuffle(spark):
    schema = "id bigint, text_hash bigint, start int, data binary, anchor bigint, windows int"
    phrases = literal_frame(spark, [(1, 1, 0, b"x" * 200, 1, 1)], schema)
    assert get_physical_plan(repeated_windows(phrases, 200)).count("Exchange") == 1


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=5), st.integers(1, 26))
def test_phrases_cover_each_window_once_and_equal_windows_share_an_anchor(texts, width):
    anchor_by_window, positions = {}, []
    for row, start, window_count, anchor in zip(
        *Phrases.of(pa.array(texts, pa.binary()), width)
    ):
        for offset in range(start, start + window_count):
            assert (
                anchor_by_window.setdefault(texts[row][offset : offset + width], anchor)
                == anchor
            )
            positions.append((row, offset))
    assert positions == [
        (r, p) for r, text in enumerate(texts) for p in range(len(text) - width + 1)
    ]
