import random
from collections import Counter

from cineshard.llm.sentence_dedup import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_span_removal_matches_brute_force(strained):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, chars=12, long_chars=30)
    sentence_pool = [
        "A. ",
        "Be? ",
        "Cee dee!  ",
        "Eff\n",
        "Gee aitch eye jay kay. ",
        "Em en oh. ",
        "中文。",
    ]
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(120)]
    seen, expected = set(), []
    for sentences in texts:
        removed_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentence.strip() for sentence in sentences[start:stop])
                char_count = sum(map(len, span))
                if span in seen and (
                    len(span) >= 3 and char_count >= 12 or char_count >= 30
                ):
                    removed_indices.update(range(start, stop))
                seen.add(span)
        expected.append(
            "".join(
                s for index, s in enumerate(sentences) if index not in removed_indices
            )
        )
    docs = documents(strained, list(enumerate(map("".join, texts))))
    assert [
        row.text for row in sorted(remove_repeated_spans(docs, rule).collect())
    ] == expected


def test_keeps_only_first_occurrence_of_frequent_passage(strained):
    passage = generate_text(0, 6) + " "
    rows = [
        (n, f"{generate_text(n)} {passage * (n % 4 > 0)}{generate_text(n + 1000)}")
        for n in range(1, 200)
    ]
    for row in remove_repeated_spans(documents(strained, rows)).collect():
        n, start = row.doc_id, len(generate_text(row.doc_id)) + 1
        assert (
            row.text
            == f"{generate_text(n)} {passage * (n == 1)}{generate_text(n + 1000)}"
        )
        assert row.removed == [(start, start + len(passage))] * (n > 1 and n % 4 > 0)
        assert row.n_removed == len(passage) * len(row.removed)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    actual = remove_repeated_spans(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "removed")
    ).collect()
    # Document 9004 repeats one string six times. Spans from the third repetition on are duplicates.
    repeated_text = dict(EDGE_CASE_ROWS)[9004]
    overrides = {
        (None, generate_text(9005)): "",
        (9004, repeated_text): repeated_text[: len(repeated_text) // 3],
    }
    expected = [
        (doc_id, overrides.get((doc_id, text), text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert_columns_preserved(actual)
