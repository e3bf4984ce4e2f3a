"""Approximate nearest neighbour search by Euclidean distance over a sharded graph index.

Vectors are hash-partitioned into shards of bounded size, so dense clusters and heavy duplication do
not cause skew. Each shard is indexed as a ``PrunedGraph``. A search replicates blocks of queries to
every shard, runs a beam search on each, and merges the per-shard top-k results.

A vector is excluded, both as a query and as a candidate, if its id is null or if it is null, empty,
all zeros or has a null or non-finite component. Only vectors of the same dimension are compared.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.functions.numbers import is_finite
from cineshard.llm.arrays import offsets_from_sizes, ranges, runs
from cineshard.llm.frames import AliasedTable, staged
from cineshard.llm.pruned_graph import BATCH_SIZE, GraphSettings, PrunedGraph
from cineshard.operators.ranking import top_per_group
from cineshard.session import get_shuffle_partitions

_NODE_SCHEMA = (
    "shard int, dimension int, node int, "
    "vec_ids array<bigint>, vector array<double>, edges array<int>"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index backed by ``nodes``, a plain DataFrame that can be saved and reloaded.

    Identical vectors within a shard are deduplicated into one node that lists all their ids.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        shard_rows: int = 10_000,
        settings: GraphSettings = GraphSettings(),
    ) -> "GraphIndex":
        """Index every valid ``(vec_id, embedding)`` row. Other columns are ignored."""
        if shard_rows < 1:
            raise ValueError("a shard must have room for a row")
        vectors = _select_valid_vectors(df)
        num_shards = max(1, math.ceil(vectors.count() / shard_rows))

        def index_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
            points, vec_ids = _distinct_points(shard.sort_by("vec_id"))
            graph = PrunedGraph.build(points, settings)
            return pa.table(
                {
                    "shard": pa.repeat(key[0], len(points)),
                    "dimension": pa.repeat(key[1], len(points)),
                    "node": np.arange(len(points), dtype=np.int32),
                    "vec_ids": vec_ids,
                    "vector": _as_lists(points),
                    "edges": _as_lists(graph.edges),
                }
            )

        sharded = vectors.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).repartitionById(num_shards, "shard")
        return cls(
            staged(
                sharded.groupBy("shard", "dimension").applyInArrow(
                    index_shard, _NODE_SCHEMA
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int | None = 192,
        block_rows: int = 20_000,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

        ``queries`` has the same columns as the indexed rows. ``score`` is the distance in double
        precision, ranks start at 1, and ties are broken by the smaller id. Rows with the query's own
        id are excluded. A duplicate id is returned once, with its minimum distance. The result is
        empty if there are no queries or no candidates. ``beam=None`` runs a brute-force search.
        """
        if k < 1 or block_rows < 1:
            raise ValueError(
                "the number of neighbours and the size of a block must be positive"
            )
        valid_queries = _select_valid_vectors(queries)
        num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        num_partitions = min(
            num_shards * num_blocks, get_shuffle_partitions(queries.sparkSession)
        )

        def group_by_task(df: DataFrame, shard: Column, block: Column):
            shard_block_id = F.col("shard").cast("bigint") * num_blocks + F.col("block")
            return (
                df.withColumns({"shard": shard, "block": block})
                .withColumn("task", (shard_block_id % num_partitions).cast("int"))
                .repartitionById(num_partitions, "task")
                .groupBy("task", "shard", "block", "dimension")
            )

        def search_group(nodes: pa.Table, block: pa.Table) -> pa.Table:
            if not len(nodes) or not len(block):
                return _MATCH_SCHEMA.empty_table()
            return _search_shard(nodes.sort_by("node"), block, k, beam)

        candidates = (
            group_by_task(self.nodes, F.col("shard"), _explode_range(num_blocks))
            .cogroup(
                group_by_task(
                    valid_queries,
                    _explode_range(num_shards),
                    _hash_partition_id(num_blocks),
                )
            )
            .applyInArrow(search_group, "query_id bigint, vec_id bigint, score double")
        )
        deduplicated = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        ranked = top_per_group(deduplicated, "query_id", ["score", "vec_id"], k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int = 10, beam: int = 192) -> float:
        """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
        exact = self.search(queries, k, beam=None).select("query_id", "vec_id")
        joined = exact.join(self.search(queries, k, beam), exact.columns, "left")
        num_found, num_expected = joined.agg(F.count("rank"), F.count("*")).first()
        return num_found / num_expected if num_expected else 1.0


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    table, vector = AliasedTable(df), F.col("vector")
    is_valid = F.forall(vector, lambda x: is_finite(x)) & F.exists(
        vector, lambda x: x != 0
    )
    return (
        table.rows.select(table["vec_id"].cast("bigint"), table["embedding"])
        .toDF("vec_id", "vector")
        .filter(F.col("vec_id").isNotNull() & is_valid)
        .distinct()
        .withColumn("dimension", F.size(vector))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _distinct_points(shard: pa.Table) -> tuple[np.ndarray, pa.ListArray]:
    """Return the shard's distinct vectors, shuffled with a fixed seed, and the ids of each."""
    points, point_indices = np.unique(
        _as_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    grouped_ids = shard["vec_id"].to_numpy()[np.argsort(point_indices, kind="stable")]
    vec_ids = pa.ListArray.from_arrays(
        offsets_from_sizes(np.bincount(point_indices)), grouped_ids
    )
    order = np.random.default_rng(0).permutation(len(points))
    return points[order].astype(np.float64), vec_ids.take(order)


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, beam: int | None
) -> pa.Table:
    graph = PrunedGraph(_as_matrix(nodes["vector"]), _as_matrix(nodes["edges"]))
    ids_by_node = nodes["vec_ids"].combine_chunks()
    offsets = ids_by_node.offsets.to_numpy()
    flat_ids = ids_by_node.values.to_numpy()
    # Only a node's smallest ids can reach the top k. Keep one extra in case it is the query's own id.
    candidate_counts = np.append(np.minimum(np.diff(offsets), k + 1), 0)
    vectors = _as_matrix(block["vector"]).astype(np.float64)
    query_ids = block["vec_id"].to_numpy()

    def search_batch(queries: np.ndarray, batch_ids: np.ndarray) -> pa.RecordBatch:
        if beam is None:
            candidates = np.tile(np.arange(len(nodes)), (len(queries), 1))
        else:
            candidates = graph.search(queries, max(beam, 2 * k + 1))[0][:, : 2 * k + 1]
        sizes = candidate_counts[candidates.ravel()]
        node_idx = np.repeat(candidates.ravel(), sizes)
        query_idx = np.repeat(np.arange(candidates.size) // candidates.shape[1], sizes)
        vec_ids = flat_ids[ranges(offsets[candidates.ravel()], sizes)]
        scores = np.sqrt(
            np.square(graph.vectors[node_idx] - queries[query_idx]).sum(axis=1)
        )
        order = np.lexsort((vec_ids, scores, query_idx))
        order = order[vec_ids[order] != batch_ids[query_idx[order]]]
        order = order[ranges(0, runs(query_idx[order])[1]) < k]
        return pa.record_batch(
            [batch_ids[query_idx[order]], vec_ids[order], scores[order]], _MATCH_SCHEMA
        )

    batch_size = 1 if beam is None else BATCH_SIZE
    batches = (
        slice(start, start + batch_size) for start in range(0, len(block), batch_size)
    )
    return pa.Table.from_batches(
        [search_batch(vectors[batch], query_ids[batch]) for batch in batches]
    )


def _as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
