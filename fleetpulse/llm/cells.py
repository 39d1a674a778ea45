"""Inverted file (IVF) partitioning of a vector space, so a search probes only the cells nearest its query."""

from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 8
_SAMPLES_PER_CELL = 16
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 256, 10
_ROWS_PER_BATCH = 1024
# Larger components could overflow when squared.
_MAX_COORDINATE = 1e100


@dataclass(frozen=True)
class Cells:
    """Coarse quantizer: vectors are assigned to the nearest centroid, and queries search the ``probes`` nearest cells."""

    centroids: np.ndarray
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, max_cells: int, recall: float) -> "Cells":
        """Fit up to ``max_cells`` centroids with k-means, and choose enough probes to reach the target ``recall``.

        Recall is estimated on the sample. The estimate is conservative, because the full table has
        closer neighbours, which fall in closer cells.
        """
        points = np.random.default_rng(0).permutation(
            np.unique(_clip_vectors(sample), axis=0)
        )
        centroids = points[: max(min(max_cells, len(points) // _SAMPLES_PER_CELL), 1)]
        for _ in range(_LLOYD_ITERATIONS):
            _, cell_ids, sizes = np.unique(
                _nearest_centroids(points, centroids),
                return_inverse=True,
                return_counts=True,
            )
            centroids = (
                np.add.reduceat(points[cell_ids.argsort()], np.cumsum(sizes) - sizes)
                / sizes[:, None]
            )

        cell_ids = _nearest_centroids(points, centroids)
        ranks = [0]
        for query in points[: _TRIAL_QUERIES * (len(centroids) > 1)]:
            neighbours = _relative_squared_distances(query, points).argsort()[
                1 : _TRIAL_NEIGHBOURS + 1
            ]
            ranks += (
                _relative_squared_distances(query, centroids)
                .argsort()
                .argsort()[cell_ids[neighbours]]
                .tolist()
            )
        return cls(centroids, int(np.quantile(ranks, recall, method="higher")) + 1)

    def holding(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        return _nearest_centroids(_clip_vectors(vectors), self.centroids)

    def to_visit(
        self, query: np.ndarray, cell_sizes: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Return the ``probes`` nearest cells, adding more until their total size exceeds ``num_neighbours``."""
        ranked_cells = _relative_squared_distances(
            _clip_vectors(query), self.centroids
        ).argsort()
        return ranked_cells[
            : max(
                self.probes,
                np.cumsum(cell_sizes[ranked_cells]).searchsorted(num_neighbours + 1)
                + 1,
            )
        ]


def _clip_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.float64).clip(-_MAX_COORDINATE, _MAX_COORDINATE)


def _relative_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared distances from one or more queries to the points, minus each query's squared norm."""
    return np.einsum("ij,ij->i", points, points) - 2 * queries @ points.T


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))
    return np.concatenate(
        [
            _relative_squared_distances(batch, centroids).argmin(axis=1)
            for batch in batches
        ]
    )
