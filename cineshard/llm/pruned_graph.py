"""A robust-pruned directed graph over the vectors of one shard (Subramanya et al., 2019).

Nodes are inserted in batches that grow with the graph (Manohar et al., 2024), so each search or
pruning step is vectorised across a whole batch.
"""

from dataclasses import dataclass

import numpy as np

from cineshard.llm.arrays import ranges, runs

BATCH_SIZE = 256
# Searches start from the first nodes. Multiple entry points avoid getting stuck in a dense cluster.
_NUM_ENTRY_POINTS = 32


@dataclass(frozen=True)
class GraphSettings:
    """Graph build settings: ``degree`` is the maximum out-degree and ``build_beam`` the beam width.

    An edge is pruned if a selected neighbour is closer to its target by a factor of ``relaxation``.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2

    def __post_init__(self):
        if self.degree < 1 or self.build_beam < 1 or self.relaxation < 1:
            raise ValueError(
                "the degree, the beam and the relaxation must each be at least 1"
            )


@dataclass
class PrunedGraph:
    """A graph with one row of ``edges`` per vector. ``len(vectors)`` is the "no node" sentinel."""

    vectors: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> "PrunedGraph":
        """Build the graph from distinct vectors, which should be in random order."""
        num_nodes, degree = len(vectors), settings.degree
        # Extra capacity for reverse edges avoids pruning a node every time one is added.
        graph = cls(
            vectors, np.full((num_nodes, degree + degree // 2), num_nodes, np.int32)
        )
        num_inserted = 1
        while num_inserted < num_nodes:
            nodes = np.arange(
                num_inserted,
                min(num_nodes, num_inserted + min(BATCH_SIZE, num_inserted // 8 + 1)),
            )
            _, expanded = graph.search(
                vectors[nodes],
                settings.build_beam,
                min(num_inserted, _NUM_ENTRY_POINTS),
            )
            graph._prune(nodes, expanded, settings)
            graph._link_back(nodes, settings)
            num_inserted += len(nodes)
        nodes_to_prune = np.flatnonzero((graph.edges < num_nodes).sum(axis=1) > degree)
        graph._prune(nodes_to_prune, graph.edges[nodes_to_prune], settings)
        return cls(vectors, graph.edges[:, :degree])

    def search(
        self,
        queries: np.ndarray,
        beam_width: int,
        num_entry_points: int = _NUM_ENTRY_POINTS,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search, returning each query's nearest nodes (sorted) and its expanded nodes."""
        sentinel = len(self.vectors)
        num_queries = len(queries)
        seen = np.zeros((num_queries, sentinel + 1), bool)
        seen[:, sentinel] = True
        beam = np.full((num_queries, beam_width), sentinel)
        dists = np.full((num_queries, beam_width), np.inf)
        pending = np.zeros((num_queries, beam_width), bool)
        active = np.arange(num_queries)
        expanded = []
        candidates = np.tile(
            np.arange(min(num_entry_points, sentinel)), (num_queries, 1)
        )
        while len(active):
            unseen = ~seen[active[:, None], candidates]
            seen[active[:, None], candidates] = True
            differences = self.vectors[candidates[unseen]]
            differences -= np.repeat(queries[active], unseen.sum(axis=1), axis=0)
            new_dists = np.full(unseen.shape, np.inf)
            new_dists[unseen] = np.einsum("ij,ij->i", differences, differences)

            order = np.argsort(np.hstack([dists[active], new_dists]), kind="stable")[
                :, :beam_width
            ]
            for current, new in (
                (beam, candidates),
                (dists, new_dists),
                (pending, unseen),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), order, axis=1
                )

            active = active[pending[active].any(axis=1)]
            nearest = pending[active].argmax(axis=1)
            pending[active, nearest] = False
            expanded.append(np.full(num_queries, sentinel))
            expanded[-1][active] = beam[active, nearest]
            candidates = self.edges[beam[active, nearest]]
        return beam, np.column_stack(expanded)

    def _link_back(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges for ``nodes``, and prune any target that exceeds its edge capacity."""
        sentinel = len(self.vectors)
        capacity = self.edges.shape[1]
        rows, columns = np.nonzero(self.edges[nodes] < sentinel)
        edge_targets = self.edges[nodes[rows], columns]
        order = np.argsort(edge_targets, kind="stable")
        starts, sizes = runs(edge_targets[order])
        targets = edge_targets[order][starts]
        incoming = np.full((len(targets), sizes.max(initial=0)), sentinel)
        incoming[np.repeat(np.arange(len(targets)), sizes), ranges(0, sizes)] = nodes[
            rows[order]
        ]
        merged = np.sort(np.hstack([self.edges[targets], incoming]))
        within_capacity = (merged < sentinel).sum(axis=1) <= capacity
        self.edges[targets[within_capacity]] = merged[within_capacity, :capacity]
        self._prune(targets[~within_capacity], merged[~within_capacity], settings)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        chunk_size = max(1, 2**19 // candidates.shape[1] ** 2)
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            self.edges[nodes[chunk]] = self._diverse(
                nodes[chunk], candidates[chunk], settings
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> np.ndarray:
        """Greedily select the nearest non-occluded candidates: a strict pass, then a relaxed one."""
        sentinel = len(self.vectors)
        differences = (
            self.vectors[np.minimum(candidates, sentinel - 1)]
            - self.vectors[nodes, None]
        )
        dot_products = differences @ differences.transpose(0, 2, 1)
        dists = np.einsum("ijj->ij", dot_products)
        available = candidates < sentinel
        dist_to_selected = np.full(dists.shape, np.inf)
        selected = np.full((len(nodes), self.edges.shape[1]), sentinel)
        degrees = np.zeros(len(nodes), int)
        for factor in (1.0, settings.relaxation**2):
            rows = np.arange(len(nodes))
            while len(rows):
                eligible = available[rows] & (
                    factor * dist_to_selected[rows] > dists[rows]
                )
                is_active = eligible.any(axis=1) & (degrees[rows] < settings.degree)
                rows = rows[is_active]
                nearest = np.where(eligible[is_active], dists[rows], np.inf).argmin(
                    axis=1
                )
                selected[rows, degrees[rows]] = candidates[rows, nearest]
                degrees[rows] += 1
                available[rows, nearest] = False
                dist_to_nearest = (
                    dists[rows]
                    + dists[rows, nearest, None]
                    - 2 * dot_products[rows, nearest]
                )
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], dist_to_nearest
                )
        return selected
