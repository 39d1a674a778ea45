"""A hierarchical navigable small-world (HNSW) index over one shard's vectors (Malkov and Yashunin, 2018).

Nodes are numbered so that every layer contains a prefix of the node IDs, and node 0 is the entry
point. Each layer is a flat array with a fixed number of neighbour slots per node. Inserts and
queries run in batches that traverse the graph in lockstep, which keeps the work vectorized in NumPy.
"""

import numpy as np

from fleetpulse.llm.arrays import concat_ranges

_NO_NODE = -1
_INSERT_BATCH_SIZE = 256
_MAX_COORDINATE = 1e15

# A beam entry packs the bits of a squared distance, a node ID and an "expanded" flag into one
# integer, so sorting the integers sorts the beam by distance.
_NODE_MASK = 2**31 - 1
_EMPTY_ENTRY = np.iinfo(np.int64).max


class HnswGraph:
    """An HNSW graph over distinct, randomly ordered ``vectors``, with ``degree`` links per node and layer.

    The bottom layer has twice as many links. The graph is built unless ``neighbours`` is provided.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        degree: int,
        neighbours: np.ndarray | None = None,
        beam: int = 100,
    ):
        if degree < 2:
            raise ValueError("a graph needs a degree of 2 or more")
        self._scale = float(np.median(np.abs(vectors).max(axis=1))) or 1.0
        self._points = self._scaled(vectors)
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((shapes[-1][0] // degree, degree))
        ends = np.cumsum([num_nodes * num_slots for num_nodes, num_slots in shapes])
        self.neighbours = (
            np.full(ends[-1], _NO_NODE, np.int32) if neighbours is None else neighbours
        )
        self._layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.neighbours, ends), shapes)
        ]
        if neighbours is None:
            for start in range(1, len(vectors), _INSERT_BATCH_SIZE):
                self._insert(
                    np.arange(start, min(start + _INSERT_BATCH_SIZE, len(vectors))),
                    beam,
                )

    def search(self, queries: np.ndarray, beam: int) -> list[np.ndarray]:
        """Return up to ``beam`` approximate nearest neighbours for each query."""
        results = []
        for start in range(0, len(queries), _INSERT_BATCH_SIZE):
            batch = self._scaled(queries[start : start + _INSERT_BATCH_SIZE])
            nodes = np.zeros((len(batch), 1), np.int64)
            for level in reversed(range(len(self._layers))):
                nodes = _unpack_node_ids(
                    self._walk(
                        self._layers[level], batch, nodes[:, 0], 1 if level else beam
                    )
                )
            results += [row[row != _NO_NODE] for row in nodes]
        return results

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        """Scale and clip so squared distances cannot overflow float32, which is precise enough for traversal."""
        return (
            (vectors.astype(np.float64) / self._scale)
            .clip(-_MAX_COORDINATE, _MAX_COORDINATE)
            .astype(np.float32)
        )

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        entry_points = np.zeros(len(batch), np.int64)
        for layer in reversed(self._layers):
            new_nodes = batch[batch < len(layer)]
            beams = self._walk(
                layer, self._points[batch], entry_points, beam if len(new_nodes) else 1
            )
            entry_points = _unpack_node_ids(beams[:, 0])
            if len(new_nodes):
                # This batch is not in the graph yet, so add its earlier nodes as candidates directly.
                earlier_nodes = np.where(
                    new_nodes < new_nodes[:, None], new_nodes, _NO_NODE
                )
                batch_candidates = self._entries(self._points[new_nodes], earlier_nodes)
                candidates = np.sort(
                    np.hstack([beams[: len(new_nodes)], batch_candidates])
                )[:, :beam]
                layer[new_nodes] = self._diverse(candidates, layer.shape[1])
                self._link_back(layer, new_nodes)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer until every beam contains only expanded nodes."""
        beams = np.full((len(queries), beam), _EMPTY_ENTRY)
        beams[:, :1] = self._entries(queries, entry_points[:, None])
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        active = np.arange(len(queries))
        visited[active, entry_points] = True
        while len(active):
            current = beams[active]
            nearest = np.arange(len(active)), (current & 1).argmin(axis=1)
            neighbours = layer[_unpack_node_ids(current[nearest])]
            current[nearest] |= 1
            unvisited = np.where(
                visited[active[:, None], neighbours], _NO_NODE, neighbours
            )
            visited[active[:, None], neighbours] = True
            current = np.sort(
                np.hstack([current, self._entries(queries[active], unvisited)])
            )[:, :beam]
            beams[active] = current
            active = active[~(current & 1).all(axis=1)]
        return beams

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Build packed beam entries from one row of ``nodes`` per query."""
        rows, slots = np.nonzero(nodes != _NO_NODE)
        node_ids = nodes[rows, slots]
        diffs = self._points.take(node_ids, axis=0)
        diffs -= queries.take(rows, axis=0)
        entries = np.full(nodes.shape, _EMPTY_ENTRY)
        squared_distances = np.einsum("ij,ij->i", diffs, diffs)
        entries[rows, slots] = (
            squared_distances.view(np.int32).astype(np.int64) << 32
        ) | (node_ids << 1)
        return entries

    def _diverse(self, candidates: np.ndarray, max_neighbours: int) -> np.ndarray:
        """Select the sorted candidates that are closer to their query than to any already selected neighbour."""
        nodes = _unpack_node_ids(candidates)
        rows = np.arange(len(candidates))
        eligible = nodes != _NO_NODE
        distances = (
            np.where(eligible, candidates >> 32, 0).astype(np.int32).view(np.float32)
        )
        points = self._points.take(nodes, axis=0)
        points -= self._points[nodes[:, :1]]
        squared_norms = np.einsum("ijk,ijk->ij", points, points)
        dot_products = points @ points.transpose(0, 2, 1)
        selected = np.full((len(nodes), max_neighbours), _NO_NODE)
        for slot in range(max_neighbours):
            nearest = rows, eligible.argmax(axis=1)
            selected[:, slot] = np.where(eligible[nearest], nodes[nearest], _NO_NODE)
            eligible &= (
                squared_norms
                + squared_norms[nearest][:, None]
                - 2 * dot_products[nearest]
                >= distances
            )
            eligible[nearest] = False
        return selected

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links to the new nodes, and prune neighbour lists that exceed capacity."""
        rows, slots = np.nonzero(layer[new_nodes] != _NO_NODE)
        neighbours = layer[new_nodes[rows], slots]
        targets, counts = np.unique(neighbours, return_counts=True)
        reverse_links = np.full((len(targets), counts.max()), _NO_NODE)
        indices = np.repeat(np.arange(len(targets)), counts), concat_ranges(0, counts)
        reverse_links[indices] = new_nodes[rows[neighbours.argsort()]]
        merged = -np.sort(-np.hstack([layer[targets], reverse_links]))
        capacity = layer.shape[1]
        layer[targets] = merged[:, :capacity]
        over_capacity = np.flatnonzero(merged[:, capacity] != _NO_NODE)
        for start in range(0, len(over_capacity), _INSERT_BATCH_SIZE):
            batch = over_capacity[start : start + _INSERT_BATCH_SIZE]
            candidates = np.sort(
                self._entries(self._points[targets[batch]], merged[batch])
            )
            layer[targets[batch]] = self._diverse(
                candidates[:, : 2 * capacity], capacity
            )


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, _NO_NODE, entries >> 1 & _NODE_MASK)
