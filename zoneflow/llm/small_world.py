"""A hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2016).

Inserts and searches are batched so that each step is a single vectorized NumPy operation.
"""

from dataclasses import dataclass

import numpy as np

BATCH_SIZE = 256
_NO_NODE = -1
_NO_ENTRY = int(np.float32(np.inf).view(np.int32)) << 32


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW graph: unit vectors in random order, and per-layer adjacency lists padded with -1.

    Layer 0 contains all nodes. Each higher layer contains a prefix of the one below, so node 0 is in every layer.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        layers = [np.full((len(vectors), 2 * degree), _NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), _NO_NODE, np.int32)
            )
        graph = cls(vectors, layers)
        start = 1
        while start < len(vectors):
            stop = min(2 * start, start + BATCH_SIZE, len(vectors))
            graph._insert(np.arange(start, stop), degree, beam)
            start = stop
        return graph

    def search(
        self, queries: np.ndarray, beam: int, hints: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours, best first, and their cosine similarities.

        ``hints`` gives each query an additional entry point in layer 0.
        """
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            entry_points, _ = self._walk(layer, queries, entry_points, 1)
        if hints is not None:
            entry_points = np.column_stack(
                [entry_points, np.where(hints == entry_points[:, 0], _NO_NODE, hints)]
            )
        return self._walk(self.layers[0], queries, entry_points, beam)

    def within(
        self,
        threshold: float,
        queries: np.ndarray,
        nodes: np.ndarray,
        cosines: np.ndarray,
    ) -> np.ndarray:
        """Expand search results into a queries-by-nodes mask of nodes with cosine similarity of at least ``threshold``.

        A large cluster of near-duplicates can overflow any beam. Queries that hit one traverse its edges in both
        directions until no more nodes meet the threshold.
        """
        rows, cols = np.nonzero(cosines >= threshold)
        matches = np.zeros((len(queries), len(self.vectors)), bool)
        matches[rows, nodes[rows, cols]] = True
        edges = self.layers[0]
        saturated = np.flatnonzero(
            np.bincount(rows) >= min(nodes.shape[1], edges.shape[1]) // 2
        )
        to_expand = np.append(matches[saturated].any(axis=0), False)
        unvisited = np.ones(len(self.vectors), bool)
        while to_expand.any():
            reached = np.append(to_expand[edges].any(axis=1), False) | to_expand
            reached[edges[to_expand[:-1]]] = True
            frontier = np.flatnonzero(reached[:-1] & unvisited)
            unvisited[frontier] = False
            matches[np.ix_(saturated, frontier)] = hits = (
                queries[saturated] @ self.vectors[frontier].T >= threshold
            )
            to_expand[:] = False
            to_expand[frontier] = hits.any(axis=0)
        return matches

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding a few of each query's best nodes per step until its beam is fully expanded.

        Each beam entry is packed into one integer so that a plain sort orders the beam. From the most significant
        bit: the float bits of the positive distance 2 - cosine, the node id plus 1, and an unexpanded flag.
        """
        results = np.empty((len(queries), beam), np.int64)
        beams = np.full(results.shape, _NO_ENTRY)
        # Each query's row of visited flags ends with a padding sentinel, which node -1 of the next row indexes into.
        stride = len(layer) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[len(layer) :: stride] = True
        active, neighbourhoods = np.arange(len(queries)), [entry_points]
        while len(active):
            candidates = [beams]
            for neighbours in neighbourhoods:
                flat_indices = neighbours + stride * active[:, None]
                distances = (
                    2
                    - (self.vectors.take(neighbours, axis=0) @ queries[:, :, None])[
                        :, :, 0
                    ]
                )
                packed = distances.view(np.int32).astype(np.int64) << 32 | (
                    2 * neighbours + 3
                )
                candidates.append(
                    np.where(visited.take(flat_indices), _NO_ENTRY, packed)
                )
                visited[flat_indices] = True
            beams = np.sort(np.hstack(candidates), axis=1)[:, :beam]
            unexpanded = beams & 1 == 1
            if not (is_active := unexpanded.any(axis=1)).all():
                results[active] = beams
                active, queries, beams, unexpanded = (
                    rows[is_active] for rows in (active, queries, beams, unexpanded)
                )
            neighbourhoods = []
            for _ in range(1 + beam // 16):
                # A fully expanded beam repeats its best node, which is harmless as its neighbours are already visited.
                best = np.arange(len(active)), unexpanded.argmax(axis=1)
                unexpanded[best] = False
                beams[best] &= ~1
                neighbourhoods.append(layer.take(_decode_node_ids(beams[best]), axis=0))
        return _decode_node_ids(results), 2 - (results >> 32).astype(np.int32).view(
            np.float32
        )

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            nodes = batch[batch < len(layer)]
            nearest, _ = self._walk(
                layer, self.vectors[batch], entry_points, beam if len(nodes) else 1
            )
            entry_points = nearest[:, :1]
            if len(nodes):
                # Nodes in the same batch cannot reach each other through the graph yet, so compare them directly.
                batch_cosines = self.vectors[nodes] @ self.vectors[nodes].T
                batch_nearest = nodes[
                    np.argsort(-batch_cosines, axis=1)[:, : degree + 1]
                ]
                layer[nodes, :degree] = self._select(
                    nodes, np.hstack([nearest[: len(nodes)], batch_nearest]), degree
                )
                self._link_back(layer, nodes, degree)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges. Each target selects among its existing edges and its nearest incoming ones."""
        targets = layer[nodes, :degree]
        order = np.lexsort(
            (-self._cosines(self.vectors[nodes], targets).ravel(), targets.ravel())
        )
        order = order[targets.ravel()[order] != _NO_NODE]
        unique_targets, starts, rows = np.unique(
            targets.ravel()[order], return_index=True, return_inverse=True
        )
        cols = np.arange(len(order)) - starts[rows]
        incoming = np.full((len(unique_targets), cols.max() + 1), _NO_NODE, np.int32)
        incoming[rows, cols] = nodes[order // degree]
        candidates = -np.sort(
            -np.hstack([layer[unique_targets], incoming[:, :degree]]), axis=1
        )
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = _NO_NODE
        candidates = -np.sort(-candidates, axis=1)
        max_degree = layer.shape[1]
        layer[unique_targets] = candidates[:, :max_degree]
        to_prune = np.flatnonzero(candidates[:, max_degree] != _NO_NODE)
        for start in range(0, len(to_prune), BATCH_SIZE):
            batch = to_prune[start : start + BATCH_SIZE]
            layer[unique_targets[batch]] = self._select(
                unique_targets[batch], candidates[batch], max_degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select diverse nearest neighbours. Candidates closer to a selected neighbour than to the node rank last."""
        candidates = np.where(candidates == nodes[:, None], _NO_NODE, candidates)
        cosines = self._cosines(self.vectors[nodes], candidates)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        rows = np.arange(len(nodes))
        scores = cosines.copy()
        selected = np.empty((len(nodes), count), np.int32)
        for rank in range(count):
            best = scores.argmax(axis=1)
            selected[:, rank] = np.where(
                scores[rows, best] > -np.inf, candidates[rows, best], _NO_NODE
            )
            np.minimum(
                scores, cosines - np.float32(4) * dominates[rows, best], out=scores
            )
            scores[rows, best] = -np.inf
        return selected

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == _NO_NODE,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.int32) >> 1) - 1
