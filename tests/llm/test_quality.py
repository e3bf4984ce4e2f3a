import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cineshard.llm.label_model import LabelModel
from cineshard.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality
from cineshard.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_implementation(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "a\n", "\n", " ", "#", "é\r", "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = assess_quality(
        with_conflicting_columns(documents(spark, rows), "KEPT")
    ).documents.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            row.text or ""
        )
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)
    assert_columns_preserved(actual)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    last_word = F.sha1(F.col("id").cast("string"))
    grouped_by_hash = spark.range(300_000).groupBy(
        F.hash(*map(F.lit, "abcd"), last_word)
    )
    collisions_df = grouped_by_hash.agg(
        F.collect_list(last_word).alias("words")
    ).filter("size(words) > 1")
    text = " ".join(f"a b c d {word}" for word in collisions_df.first().words)
    assert (
        assess_quality(documents(spark, [(1, text)])).documents.first().n_repeat_words
        == 0
    )


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean = [generate_text(seed) for seed in range(40)] + [
        generate_text(40) + "\nNo." * 4
    ]
    # Deliberately corrupted text.
    low_quality = [
        generate_text(50).replace(" ", "### "),
        generate_text(51).upper().replace(" ", "!! "),
        None,
        "Too short",
    ]
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(clean + low_quality))), "kept", "n_words"
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(clean)


def test_expectation_maximisation_recovers_accuracies():
    rng = random.Random(0)
    accuracies = [0.95, 0.85, 0.7, 0.6]
    counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        counts[tuple(vote * (rng.random() < 0.7) for vote in votes)] += 1
    model = LabelModel.fit("abcd", counts)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.positive_share == pytest.approx(0.7, abs=0.02)
    assert model.probability([1, 0, -1, -1]) > 0.5


def test_verdicts_match_held_out_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").withColumnRenamed(
        "quality", "good"
    )
    joined_df = (
        quality_verdicts(spark, medium_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    matches = [row.kept == row.good for row in joined_df.collect()]
    assert sum(matches) / len(matches) > 0.98
