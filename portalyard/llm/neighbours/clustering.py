"""Balanced k-means clustering, which yields clusters of roughly equal size even on skewed data."""

from __future__ import annotations

import numpy as np

_SPLIT_STEPS = 4
_REFINEMENT_STEPS = 8
_MAX_IMBALANCE = 3
_MAX_DISTANCES_PER_BATCH = 1 << 22


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Recursively bisect the sample into equal-sized clusters, then refine their centroids with k-means.

    Splits depend on vector count rather than density, so dense regions get a proportional share of the centroids.
    """
    rng = np.random.default_rng(0)
    centroids = np.array(_bisect_clusters(sample, n_clusters, rng))
    for _ in range(_REFINEMENT_STEPS):
        centroids = _refine_centroids(sample, centroids, rng)
    return centroids


def _bisect_clusters(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run 2-means recursively with fixed sizes: project onto the line between the means and split at a quantile."""
    if n_clusters == 1:
        return [vectors.mean(axis=0)]
    n_left = n_clusters // 2
    direction = np.subtract(*rng.choice(vectors, 2, replace=False))
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            np.argsort(vectors @ direction, kind="stable"),
            [len(vectors) * n_left // n_clusters],
        )
        direction = vectors[right].mean(axis=0) - vectors[left].mean(axis=0)
    return _bisect_clusters(vectors[left], n_left, rng) + _bisect_clusters(
        vectors[right], n_clusters - n_left, rng
    )


def _refine_centroids(
    sample: np.ndarray, centroids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run one k-means iteration, then rebalance by reusing the smallest clusters' centroids to split the largest."""
    squared_norms = (centroids**2).sum(axis=1)
    batches = np.array_split(
        sample, len(sample) * len(centroids) // _MAX_DISTANCES_PER_BATCH + 1
    )
    assignments = np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )
    sums = np.zeros_like(centroids)
    sizes = np.bincount(assignments, minlength=len(centroids))
    np.add.at(sums, assignments, sample)
    means = np.where(
        sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids
    )
    by_size = np.argsort(sizes, kind="stable")
    for small, large in zip(by_size, by_size[::-1]):
        if sizes[large] <= _MAX_IMBALANCE * max(1, sizes[small]):
            break
        means[[small, large]] = _bisect_clusters(sample[assignments == large], 2, rng)
    return means
