"""Tests for toxicity scoring. The abusive texts in this file are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cineshard.llm.queries import toxicity_scores
from cineshard.llm.toxicity import ToxicityModel
from cineshard.llm.toxicity_features import Lexicon, dense_features
from cineshard.sources.literals import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_sample_text(seed):
    """Generate text, adding three variants of a made-up, out-of-lexicon insult for every fourth seed."""
    rng = random.Random(seed)
    words = generate_text(seed, 6).split()
    for _ in range(3 * (seed % 4 == 0)):
        words.insert(
            rng.randrange(len(words)), "zgrub" + "".join(rng.choices(SYLLABLES, k=2))
        )
    return " ".join(words)


def test_dense_features_match_expected_values():
    texts = pa.array(
        ["You STUPID id10t!! Really?", "", "A stupid mistake", "you", "zgrubka s.c.u.m"]
    )
    features = dense_features(texts, Lexicon.of({"zgrub": 0.7}))
    assert features["insult_hits"].tolist() == [2, 0, 1, 0, 1]
    assert features["0.65_density"].tolist() == [0.5, 0, 1 / 3, 0, 1]
    assert features["second_person_closeness"].tolist() == [0.5, 0, 0, 0, 0]
    assert features["obfuscation_rate"].tolist() == [0.25, 0, 0, 0, 0.5]
    assert (features["shouted_rate"][0], features["exclamation_rate"][0]) == (0.25, 0.5)
    assert not any(values[1] for values in features.values())


def test_learns_unknown_insults_despite_noisy_labels_and_near_duplicates(spark):
    near_duplicates = [
        (1000 + n, make_near_duplicate(make_sample_text(0), n)) for n in range(200)
    ]
    docs = documents(
        spark,
        [(n, make_sample_text(n)) for n in range(400)]
        + near_duplicates
        + EDGE_CASE_ROWS,
    )
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    labels += [(None, 1), (1, None), (2, 7), (4, 0), (9000, 0), (9005, 0), (777_777, 1)]
    model = ToxicityModel.fit(
        docs, literal_frame(spark, labels, LABEL_SCHEMA), tree_count=5
    )
    rows = model.score(with_conflicting_columns(docs, "score", "prediction")).collect()

    assert Counter(row[:2] for row in rows) == Counter(docs.collect())
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    held_out = [row for row in rows if row.doc_id in range(300, 400)]
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 4 == 0) for row in held_out])
        >= 0.97
    )
    assert_columns_preserved(rows)


def test_single_class_labels_give_constant_score(spark):
    docs = documents(spark, [(n, generate_text(n)) for n in range(5)])
    model = ToxicityModel.fit(
        docs, literal_frame(spark, [(1, 0), (2, 0)], LABEL_SCHEMA)
    )
    assert {row.score for row in model.score(docs).collect()} == {0.0}


def test_only_example_of_a_class_is_never_held_out(spark):
    docs = documents(spark, [(n, make_sample_text(n)) for n in range(2)])
    model = ToxicityModel.fit(
        docs, literal_frame(spark, [(0, 1), (1, 0)], LABEL_SCHEMA), tree_count=1
    )
    assert model.trees is not None
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.92
    assert np.mean([row.score - row.toxic for row in rows]) == pytest.approx(
        0, abs=0.05
    )
