"""Toxicity scores from gradient-boosted trees with isotonic calibration (Zadrozny and Elkan, 2002).

The model is fitted on a bounded sample of labelled documents: first a lexicon, then the trees on
``dense_features``, and finally the calibration on held-out examples. Scoring is a single pass over
all texts with no shuffle.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.llm.arrays import CHUNK_BYTES, byte_lengths, chunk_slices
from cineshard.llm.expressions import indices, let
from cineshard.llm.frames import AliasedTable, compact_scratch_storage, staged
from cineshard.llm.toxicity_features import Lexicon, dense_features
from cineshard.llm.toxicity_lexicon import TermCounts
from cineshard.operators.ordering import POSITION, add_row_numbers
from cineshard.operators.sizing import estimate_partitions
from cineshard.sources.literals import literal_frame

# Every Nth example of each label is held out for calibration.
_CALIBRATION_EVERY = 4
_EXAMPLES_PER_TASK = 25_000
_SHINGLE_WORDS, _SKETCH_HASHES = 5, 5


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. Always predicts ``toxic_share`` unless fitted on both classes."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        max_terms: int = 20_000,
        tree_count: int = 25,
        tree_depth: int = 3,
    ) -> "ToxicityModel":
        """Fit on the texts in ``docs`` that are labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        At most ``max_examples`` labelled ids are sampled by hash, which also bounds the size of the
        only broadcast. Null ids, other label values and labels without a document are ignored. An id
        with conflicting labels is treated as toxic. Exact and near-duplicate texts count once.
        """
        examples = _sample_examples(docs, labels, max_examples)
        label_counts = dict(examples.groupBy("label").count().collect())
        num_examples = sum(label_counts.values())
        toxic_share = label_counts.get(1, 0) / max(num_examples, 1)
        if len(label_counts) < 2:
            return cls(toxic_share)

        term_counts = TermCounts.of(examples, toxic_share, max_terms)
        leave_one_out_lexicons = {
            label: term_counts.lexicon(without_label=label) for label in label_counts
        }
        features = _features(F.col("text"), F.col("label"), leave_one_out_lexicons)
        features_df = staged(
            examples.select("example", "label", "calibrates", features)
        )
        train_df = (
            features_df.filter(~F.col("calibrates"))
            .repartition(math.ceil(num_examples / _EXAMPLES_PER_TASK))
            .sortWithinPartitions("example")
        )
        trees = GBTClassifier(
            maxIter=tree_count,
            maxDepth=tree_depth,
            stepSize=0.2,
            maxBins=64,
            minInstancesPerNode=min(20, num_examples // 50 + 1),
            seed=0,
        ).fit(train_df)
        calibration = _fit_calibration(
            _with_raw_score(trees, features_df.filter("calibrates"))
        )
        return cls(toxic_share, term_counts.lexicon(), trees, calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the toxicity probability, computed from ``text`` alone.

        Null text is treated as empty, identical texts get identical scores, and empty input returns no rows.
        """
        table = AliasedTable(docs)
        if self.trees is None:
            return table.restore(table.rows, score=F.lit(self.toxic_share))
        features_df = table.rows.select(
            "*", _features(table.text(), F.lit(0), {0: self.lexicon})
        )
        scored_df = self.calibration.transform(_with_raw_score(self.trees, features_df))
        return table.restore(scored_df, ["score"])


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deduplicated sample as ``(example, label, text, calibrates)`` rows."""
    labels_table = AliasedTable(labels)
    docs_table = AliasedTable(docs)
    sampled_labels = (
        labels_table.rows.select(
            labels_table["doc_id"].cast("bigint"), labels_table["toxic"].cast("int")
        )
        .toDF("example", "label")
        .filter(F.col("example").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("example")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("example"), "example")
        .limit(max_examples)
    )
    texts = docs_table.rows.select(
        docs_table["doc_id"].cast("bigint"), docs_table.text()
    ).toDF("example", "text")
    labelled_df = staged(
        texts.join(F.broadcast(sampled_labels), "example")
        .groupBy("example", "label")
        .agg(F.min("text").alias("text"))
    )
    repartitioned_df = labelled_df.repartition(
        estimate_partitions(labelled_df), "example"
    )
    return staged(
        repartitioned_df.join(
            _assign_calibration_split(_drop_near_duplicate_examples(labelled_df)),
            "example",
        )
    )


def _assign_calibration_split(examples: DataFrame) -> DataFrame:
    """Return a stratified ``(example, calibrates)`` split. Sorted runs let a label span many tasks."""
    hashed_df = examples.withColumn("draw", F.xxhash64("example"))
    with compact_scratch_storage(examples.sparkSession):
        ranked_df = add_row_numbers(hashed_df, ["label", "draw"]).rows
    harmless_count = ranked_df.filter(F.col("label") == 0).count()
    rank_in_label = F.col(POSITION) - F.col("label") * harmless_count + 1
    return ranked_df.select(
        "example", (rank_in_label % _CALIBRATION_EVERY == 0).alias("calibrates")
    )


def _drop_near_duplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Keep examples that share less than half of their MinHash sketch with earlier ones of their label.

    Otherwise, every rare word in a heavily duplicated toxic text would look like an insult. Each hash
    is assigned to its first example, so partial aggregation collapses duplicates before the shuffle.
    """

    def compute_bottom_k_hashes(words: Column) -> Column:
        starts = indices(F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1)))
        hashes = F.transform(
            starts, lambda i: F.xxhash64(F.slice(words, i + 1, _SHINGLE_WORDS))
        )
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, _SKETCH_HASHES)

    def with_sketch_size(hashes: Column) -> Column:
        return F.transform(
            hashes, lambda h: F.struct(h.alias("hash"), F.size(hashes).alias("size"))
        )

    sketch = F.inline(
        let(let(F.split("text", " "), compute_bottom_k_hashes), with_sketch_size)
    )
    return (
        labelled_df.select("example", "label", sketch)
        .groupBy("hash", "label")
        .agg(F.min("example").alias("first"), F.min_by("size", "example").alias("size"))
        .groupBy("first", "label", "size")
        .count()
        .filter(2 * F.col("count") > F.col("size"))
        .select(F.col("first").alias("example"), "label")
    )


def _features(
    text: Column, lexicon_key: Column, lexicons: Mapping[int, Lexicon]
) -> Column:
    """Build the ``features`` vector for each text using the lexicon selected by ``lexicon_key``."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array, lexicon_keys: pa.Array) -> pa.Array:
        vectors = [None] * len(texts)
        byte_sizes = byte_lengths(texts)
        for key, lexicon in lexicons.items():
            row_indices = np.flatnonzero(lexicon_keys.to_numpy() == key)
            for chunk in chunk_slices(byte_sizes[row_indices], CHUNK_BYTES):
                features = dense_features(texts.take(row_indices[chunk]), lexicon)
                for row_index, vector in zip(
                    row_indices[chunk], np.column_stack(list(features.values()))
                ):
                    vectors[row_index] = vector
        return pa.array(vectors, pa.list_(pa.float64()))

    return array_to_vector(extract_features(text, lexicon_key)).alias("features")


def _with_raw_score(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def _fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit on at most 1,001 rounded scores. Anchor points at 0 and 1 stabilise fits on small samples."""
    points = scored_df.groupBy(F.round("raw", 3).alias("raw")).agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")
    )
    endpoints = [(0.0, 0.0, 1.0), (1.0, 1.0, 1.0)]
    anchors = literal_frame(
        scored_df.sparkSession, endpoints, "raw double, label double, weight double"
    )
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="score"
    )
    return isotonic.fit(points.union(anchors).repartition(1))
