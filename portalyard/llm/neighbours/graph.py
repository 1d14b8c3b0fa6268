"""A proximity graph for finding the centroids nearest to a vector without an exhaustive search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BEAM_WIDTH = 8

_NEIGHBOUR_LINKS = 24
_MAX_ELEMENTS_PER_BATCH = 1 << 18
_MAX_VISITS_PER_BATCH = 1 << 19


class Matches(NamedTuple):
    """Parallel arrays of query vector indices (``owners``), target indices and the distance for each pair."""

    owners: np.ndarray
    targets: np.ndarray
    distances: np.ndarray

    def take(self, selector: np.ndarray) -> Matches:
        """Return the matches selected by an index array or boolean mask."""
        return Matches(*(column[selector] for column in self))

    def firsts(self) -> np.ndarray:
        """Return, for each match, the index of its query's first match. Matches must be sorted by ``owners``."""
        return self.owners.searchsorted(self.owners)

    def ranks(self) -> np.ndarray:
        """Return the zero-based rank of each match within its query."""
        return np.arange(len(self.owners)) - self.firsts()

    def within(self, ratio: float) -> np.ndarray:
        """Return a mask of the matches whose distance is at most ``ratio`` times that of their query's first match."""
        return np.isinf(ratio) | (
            self.distances / ratio <= self.distances[self.firsts()]
        )


def compute_distances(
    vectors: np.ndarray,
    vector_indices: np.ndarray,
    points: np.ndarray,
    point_indices: np.ndarray,
) -> Matches:
    """Compute Euclidean distances between paired rows of two matrices, batched so memory is independent of dimension."""
    distances = np.empty(len(vector_indices))
    batch_size = _MAX_ELEMENTS_PER_BATCH // vectors.shape[1] + 1
    for start in range(0, len(vector_indices), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.sqrt(
            np.square(
                vectors[vector_indices[batch]] - points[point_indices[batch]]
            ).sum(axis=1)
        )
    return Matches(vector_indices, point_indices, distances)


class CentroidGraph:
    """A graph linking each centroid to its nearest neighbours and to the centroids at index offsets 1, 2, 4 and so on.

    The long-range links keep the graph connected and let a search leave a dense region in a few hops.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        n_nodes = len(centroids)
        squared_norms = (centroids**2).sum(axis=1)
        degree = min(_NEIGHBOUR_LINKS, n_nodes - 1)
        batches = np.array_split(
            centroids, min(n_nodes, n_nodes**2 // _MAX_VISITS_PER_BATCH + 1)
        )
        neighbour_links = [
            np.argpartition(squared_norms - 2 * batch @ centroids.T, degree)[
                :, : degree + 1
            ].copy()
            for batch in batches
        ]
        long_range_links = (
            np.arange(n_nodes)[:, None] + (1 << np.arange(n_nodes.bit_length()))
        ) % n_nodes
        self.links = np.hstack([np.vstack(neighbour_links), long_range_links]).astype(
            np.int32
        )

    def near(self, vectors: np.ndarray, ratio: float, at_least: int = 1) -> Matches:
        """Find centroids within ``ratio`` times each vector's distance to its nearest centroid, nearest first.

        The nearest ``at_least`` centroids, up to :data:`BEAM_WIDTH`, are always included.
        """
        batch_size = _MAX_VISITS_PER_BATCH // len(self.centroids) + 1
        results = []
        for start in range(0, len(vectors), batch_size):
            matches = self._search(vectors[start : start + batch_size], ratio)
            is_near = matches.within(ratio) | (matches.ranks() < at_least)
            results.append(
                matches._replace(owners=matches.owners + start).take(is_near)
            )
        return Matches(*map(np.concatenate, zip(*results)))

    def _search(self, vectors: np.ndarray, ratio: float) -> Matches:
        """Run a vectorized beam search, expanding nodes that rank within the beam width or lie within ``ratio``."""
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, 0] = True
        beam = frontier = compute_distances(
            vectors,
            np.arange(len(vectors)),
            self.centroids,
            np.zeros(len(vectors), int),
        )
        while len(frontier.owners):
            reached = np.zeros_like(visited)
            reached[frontier.owners[:, None], self.links[frontier.targets]] = True
            vector_indices, nodes = np.nonzero(reached > visited)
            visited |= reached
            candidates = Matches(
                *map(
                    np.concatenate,
                    zip(
                        beam,
                        compute_distances(
                            vectors, vector_indices, self.centroids, nodes
                        ),
                    ),
                )
            )
            order = np.lexsort((candidates.distances, candidates.owners))
            candidates = candidates.take(order)
            is_new = order >= len(beam.owners)
            keep_mask = (candidates.ranks() < BEAM_WIDTH) | candidates.within(ratio)
            beam = candidates.take(keep_mask)
            frontier = candidates.take(keep_mask & is_new)
        return beam
