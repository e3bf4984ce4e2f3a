import math

import numpy as np
import pytest

from cineshard.llm.neighbours import GraphIndex
from cineshard.llm.pruned_graph import GraphSettings, PrunedGraph
from cineshard.sources.literals import literal_frame
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def test_recall_across_shards_with_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24))
    vectors[1::3] = vectors[1] + 0.01 * rng.normal(size=(1000, 24))
    vectors[2::9] = vectors[2]
    vectors_df = literal_frame(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = GraphIndex.build(vectors_df, shard_rows=1000)
    queries = vectors_df.filter("vec_id % 50 = 0")
    assert sorted(sum((row.vec_ids for row in index.nodes.collect()), [])) == list(
        range(3000)
    )

    results = sorted(index.search(queries, 10, beam=48, block_rows=25).collect())
    hits = 0
    for query_id in range(0, 3000, 50):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in neighbours] == pytest.approx(
            [distances[row.vec_id] for row in neighbours]
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert hits / 600 >= 0.95
    assert index.recall(queries, 10, beam=48) == pytest.approx(hits / 600)


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [1.0, 1.0]),
    ]
    rows += [
        (3, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        (5, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        literal_frame(spark, rows, SCHEMA), "shard", "vector"
    )
    result_df = GraphIndex.build(vectors_df, shard_rows=2).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
    ]


def test_relaxed_pruning_keeps_more_edges_within_max_degree():
    points = np.random.default_rng(0).uniform(size=(400, 2))
    strict, relaxed = (
        PrunedGraph.build(points, GraphSettings(12, 24, r)) for r in (1.0, 2.0)
    )
    assert strict.edges.shape == relaxed.edges.shape == (400, 12)
    assert (strict.edges < 400).sum() < (relaxed.edges < 400).sum()
    assert (strict.search(points, 8)[0][:, 0] == np.arange(400)).mean() > 0.98
