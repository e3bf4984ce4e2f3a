import random
import re
from collections import Counter

import pytest
import xxhash

from cineshard.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_near_duplicate,
    generate_text,
    ranked,
    with_conflicting_columns,
)

NEAR_DUPLICATE_CLUSTER = [
    make_near_duplicate(generate_text(0, 50), seed, edits=seed % 5)
    for seed in range(150)
]
NEAR_DUPLICATE_PAIRS = [
    text
    for n in range(1, 25)
    for text in (generate_text(n, 30), make_near_duplicate(generate_text(n, 30), n))
]
ROWS = [
    *enumerate(NEAR_DUPLICATE_CLUSTER + NEAR_DUPLICATE_PAIRS),
    (500, generate_text(1, 30).upper()),
    *EDGE_CASE_ROWS,
]


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def components():
    """Return connected components of ``(doc_id, text, fingerprint)`` rows by comparing all pairs."""
    groups = []
    for row in ((*row, reference_fingerprint(row[1])) for row in ROWS):
        matching_groups = [
            g
            for g in groups
            if any((row[2] ^ other[2]).bit_count() <= 4 for other in g)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [row])
        ]
    return groups


def test_sliced_buckets_match_brute_force_components(strained, components):
    actual = to_multiset(near_duplicate_groups(documents(strained, ROWS), slice_size=8))
    assert Counter(
        {
            (i, fingerprint % 2**64, group_id): n
            for (i, fingerprint, group_id), n in actual.items()
        }
    ) == Counter(
        (doc_id, fingerprint, min((row[0] for row in group), key=ranked))
        for group in components
        for doc_id, _, fingerprint in group
    )
    assert max(len({row[2] for row in group}) for group in components) > 40


def test_keeps_only_lowest_doc_id_per_group(spark, components):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS), "fingerprint")
    ).collect()
    expected_ids = Counter(
        min((row[0] for row in group), key=ranked) for group in components
    )
    assert Counter(row.doc_id for row in deduplicated) == expected_ids
    assert {row[:2] for row in deduplicated} <= set(ROWS)
    assert_columns_preserved(deduplicated)


@pytest.mark.parametrize("distance, corpus", [(0, 10), (3, 10), (4, 10), (4, 10**11)])
def test_fingerprints_within_hamming_distance_share_a_blocking_key(distance, corpus):
    masks = block_masks(distance, corpus)
    rng = random.Random(0)
    assert all(2 ** mask.bit_count() >= corpus / 2 for mask in masks)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(flipped_bits & mask == 0 for mask in masks)
