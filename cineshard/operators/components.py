"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each step, every node picks the node with the smallest hash among itself and its neighbours as its
representative, and edges are rewritten between representatives. Each step removes a constant fraction
of the nodes in expectation, so even a long chain takes O(log n) steps on a shrinking graph.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.operators.skew import look_up_pair_values, salted_join
from cineshard.sources.scratch import saved

# Switch to single-task union-find once the contracted graph has at most this many edges.
MAX_UNION_FIND_EDGES = 100_000


def label_connected_components(
    edges: DataFrame, max_union_find_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Return ``(node, label)`` for each node that has an edge to another node.

    ``edges`` has two bigint columns. Two nodes share a label if and only if a path connects them.
    The label is the id of one node in their component.
    """
    graph = saved(_normalize_edges(edges.toDF("a", "b")))
    labels_by_step = []
    while not labels_by_step or graph.count() > max_union_find_edges:
        labels_by_step.append(
            saved(_choose_node_labels(graph, step=len(labels_by_step)))
        )
        graph = saved(_contract_graph(graph, labels_by_step[-1]))

    labels = saved(_label_with_union_find(graph))
    for step_labels in reversed(labels_by_step):
        label_mapping = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        labels = salted_join(step_labels, label_mapping, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_node_labels(graph: DataFrame, step: int) -> DataFrame:
    def compute_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(step)).alias("hash"),
            F.col(node_col).alias("node"),
        )

    endpoints = graph.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    min_priority = F.min(F.least(compute_priority("a"), compute_priority("b")))
    return endpoints.groupBy("node").agg(min_priority["node"].alias("label"))


def _contract_graph(graph: DataFrame, node_labels: DataFrame) -> DataFrame:
    relabelled_edges = look_up_pair_values(graph, ["a", "b"], node_labels)
    return _normalize_edges(relabelled_edges.select("of_a", "of_b").toDF("a", "b"))


def _label_with_union_find(graph: DataFrame) -> DataFrame:
    """Run union-find on a graph known to be small, where further contraction would only add overhead."""

    # Nested so that it is serialized by value and workers do not need to import it.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(a)] = find_root(b)
        columns = [
            pa.array(values, pa.int64())
            for values in (parents, map(find_root, parents))
        ]
        yield pa.record_batch(columns, names=["node", "label"])

    return graph.coalesce(1).mapInArrow(label_partition, "node bigint, label bigint")
