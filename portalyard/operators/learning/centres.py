"""Fit sparse centroids to a bounded sample of documents, inferring the number of topics from the sample."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa

from portalyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

# One row per cluster, centroid and word. Centroids of the same topic share a ``part``.
CENTROID_SCHEMA = "cluster bigint, centre bigint, part bigint, is_open boolean, word string, share double"

INITIAL_CLUSTERS = 32
CLUSTERS_PER_TOPIC = 3
MIN_MERGE_COSINE = 0.3
WORDS_PER_CENTROID = 64

# Below this average cluster size, centroids are mostly noise, so doubling k would add no information.
MIN_CLUSTER_SIZE = 10

_MAX_ITERATIONS = 20


class _SparseSample:
    """A sparse document-term matrix with unit-norm rows, built from ``(word, weight, catalog mean weight)`` terms."""

    def __init__(self, terms: pa.ListArray) -> None:
        words, weights, means = terms.flatten().flatten()
        encoded = words.dictionary_encode()
        self.values = weights.to_numpy()
        self.words = encoded.dictionary
        self.columns = encoded.indices.to_numpy()
        self.size = len(terms)
        self.rows = np.repeat(np.arange(self.size), terms.value_lengths().to_numpy())
        self.overall_mean = np.zeros(len(self.words))
        self.overall_mean[self.columns] = means.to_numpy()

    def cosines(self, centroid: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * centroid[self.columns])

    def sums(self, labels: np.ndarray) -> np.ndarray:
        """Sum the document vectors in each cluster, ignoring documents labelled -1."""
        sums = np.zeros((labels.max() + 1, len(self.words)), np.float32)
        is_assigned = labels[self.rows] >= 0
        np.add.at(
            sums,
            (labels[self.rows[is_assigned]], self.columns[is_assigned]),
            self.values[is_assigned],
        )
        return sums

    def centres(self, labels: np.ndarray) -> np.ndarray:
        sums = self.sums(labels)
        return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _k_means(sample: _SparseSample, k: int) -> np.ndarray:
    """Label each document using spherical k-means with k-means++ seeding (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(1)
    similarities = []
    distances = np.ones(sample.size)
    while len(similarities) < k and distances.max() > 1e-5:
        is_seed = np.arange(sample.size) == rng.choice(
            sample.size, p=distances**2 / (distances**2).sum()
        )
        similarities.append(sample.cosines(sample.centres(is_seed - 1)[0]))
        distances = np.minimum(distances, 1 - similarities[-1])
    labels = None
    for _ in range(_MAX_ITERATIONS):
        previous_labels, labels = (
            labels,
            np.unique(np.argmax(similarities, axis=0), return_inverse=True)[1],
        )
        if np.array_equal(previous_labels, labels):
            break
        similarities = [sample.cosines(centroid) for centroid in sample.centres(labels)]
    return labels


def _merge_similar_clusters(
    centroids: np.ndarray, sizes: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    """Map each cluster to the larger one it merges into, or to itself, by mean-centred cosine similarity."""
    centred = centroids - mean.astype(centroids.dtype)
    centred /= np.linalg.norm(centred, axis=1, keepdims=True).clip(min=1e-12)
    similarity = centred @ centred.T
    merged_into: dict[int, int] = {}
    for cluster in np.argsort(-sizes, kind="stable").tolist():
        candidates = [
            larger
            for larger in merged_into
            if similarity[larger, cluster] >= MIN_MERGE_COSINE
        ]
        merged_into[cluster] = (
            merged_into[max(candidates, key=similarity[cluster].item)]
            if candidates
            else cluster
        )
    return np.array([merged_into[cluster] for cluster in range(len(centroids))])


def fit_centroids(documents: pa.Table, max_clusters: int) -> pa.Table:
    """Fit centroids to one cluster's ``(cluster, resource_id, terms)`` rows, returning :data:`CENTROID_SCHEMA` rows.

    k is doubled while merging leaves too few clusters per topic, since distinct topics may then share a cluster. If
    ``max_clusters`` is reached first and there are several parts, they are flagged ``is_open`` for further splitting.
    """
    sample = _SparseSample(documents.sort_by("resource_id")["terms"].combine_chunks())
    for n_doublings in count():
        k = min(INITIAL_CLUSTERS << n_doublings, max_clusters)
        labels = _k_means(sample, k)
        centroids = sample.centres(labels)
        sizes = np.bincount(labels)
        topic_ids = _merge_similar_clusters(
            sample.sums(labels) / sizes[:, None], sizes, sample.overall_mean
        )
        has_enough_clusters = (
            CLUSTERS_PER_TOPIC * len(set(topic_ids)) <= k
            or k * MIN_CLUSTER_SIZE >= sample.size
        )
        if has_enough_clusters or k == max_clusters:
            break
    top_word_ids = np.argsort(-centroids, axis=1, kind="stable")[:, :WORDS_PER_CENTROID]
    centroid_ids, ranks = np.nonzero(
        np.take_along_axis(centroids, top_word_ids, axis=1)
    )
    word_ids = top_word_ids[centroid_ids, ranks]
    needs_split = not has_enough_clusters and len(set(topic_ids)) > 1
    id_columns = {
        "cluster": pa.repeat(documents["cluster"][0], len(centroid_ids)),
        "centre": centroid_ids,
        "part": topic_ids[centroid_ids],
    }
    term_columns = {
        "word": sample.words.take(word_ids),
        "share": centroids[centroid_ids, word_ids].astype(float),
    }
    return pa.table(
        id_columns | {"is_open": np.full(len(centroid_ids), needs_split)} | term_columns
    )
