"""A generative model of labeling function votes given the latent label (data programming; Ratner et al., 2016).

Given the label, each vote depends on at most one other vote. The dependency forest maximises conditional mutual
information (Chow and Liu, 1968), so correlated labeling functions are not double-counted. The forest and the
probabilities are fitted by expectation maximisation (EM) from the frequency of each vote pattern.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MAX_STEPS, _SETTLED = 30, 1e-4
_QUANTIZATION_STEP = 2.0**-20
_SMOOTHING = 0.5
# Minimum fraction of a vote's entropy a dependency must explain. Weaker ones are confounded with the label's effect.
_MIN_DEPENDENCE = 0.15


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``log_votes[label, labeling function, parent vote, vote]`` is a log probability. A root node is its own parent.
    """

    log_prior: np.ndarray
    parents: np.ndarray
    log_votes: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = votes.astype(np.int64)
        log_likelihoods = self.log_votes[
            :, np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        log_joint = self.log_prior[:, None] + log_likelihoods.sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(vote_patterns: DataFrame, n_voters: int) -> LabelModel:
    """Fit a label model to a materialized table of ``votes`` bitmasks, their ``count`` and a nullable ``label``.

    Labels are optional. If there are any, the total weight of unlabelled rows is capped at that of labelled rows, so a
    large corpus cannot override the labels when the model is misspecified. Each iteration aggregates on the executors.
    """
    n_labelled, n_unlabelled = vote_patterns.selectExpr(
        "sum(nvl2(label, count, 0))", "sum(nvl2(label, 0, count))"
    ).first()
    unknown_weight = (
        min(1.0, n_labelled / n_unlabelled) if n_labelled and n_unlabelled else 1.0
    )
    model = None
    for _ in range(_MAX_STEPS):
        partial_sums = vote_patterns.mapInArrow(
            partial(_expectation_step, model, n_voters, unknown_weight), "pairs binary"
        ).collect()
        pair_counts = sum(
            (np.frombuffer(row.pairs) for row in partial_sums),
            np.zeros(8 * n_voters**2),
        )
        previous = model
        model = _maximisation_step(pair_counts.reshape(2, n_voters, 2, n_voters, 2))
        if previous and np.allclose(
            previous.accuracies, model.accuracies, rtol=0, atol=_SETTLED
        ):
            break
    return model


def _expectation_step(
    model: LabelModel | None,
    n_voters: int,
    unknown_weight: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's expected pair counts for :func:`_maximisation_step`.

    Without a model, posteriors are initialised with a noisy-OR that treats each positive vote as moderate evidence.
    """
    pair_counts = np.zeros((2, 2 * n_voters, 2 * n_voters))
    for batch in batches:
        votes = (batch["votes"].to_numpy()[:, None] >> np.arange(n_voters) & 1).astype(
            bool
        )
        labels = batch["label"].cast(pa.float64()).to_numpy(zero_copy_only=False)
        posteriors = model.posterior(votes) if model else 1 - 0.7 ** votes.sum(axis=1)
        soft_labels = np.where(np.isnan(labels), posteriors, labels)
        weights = batch["count"].to_numpy() * np.where(
            np.isnan(labels), unknown_weight, 1
        )
        one_hot = (
            np.stack([~votes, votes], axis=2).reshape(len(votes), -1).astype(float)
        )
        for label, probability in enumerate((1 - soft_labels, soft_labels)):
            # Multiples of a power of two sum exactly, so quantizing makes the model independent of partitioning.
            pair_counts[label] += (
                one_hot.T
                * np.round(weights * probability / _QUANTIZATION_STEP)
                * _QUANTIZATION_STEP
            ) @ one_hot
    yield pa.record_batch({"pairs": [pair_counts.tobytes()]})


def _maximisation_step(pair_counts: np.ndarray) -> LabelModel:
    """Return the smoothed maximum likelihood model.

    ``pair_counts[label, i, a, j, b]`` is how often labeling function i votes a while labeling function j votes b.
    """
    nodes = np.arange(pair_counts.shape[1])
    label_counts = pair_counts[:, 0, :, 0, :].sum(axis=(1, 2))
    n_correct = pair_counts[0, nodes, 0, nodes, 0] + pair_counts[1, nodes, 1, nodes, 1]
    prior = (label_counts + _SMOOTHING) / (label_counts.sum() + 2 * _SMOOTHING)

    # Smooth towards the distribution pooled over both labels, so a labeling function that never fires is uninformative.
    pooled = pair_counts.sum(axis=0) + _SMOOTHING
    pair_counts = pair_counts + 2 * _SMOOTHING * pooled / pooled.sum(
        axis=3, keepdims=True
    )
    marginal_product = pair_counts.sum(axis=2, keepdims=True) * pair_counts.sum(
        axis=4, keepdims=True
    )
    mutual_info = (
        pair_counts
        * np.log(
            pair_counts * pair_counts.sum(axis=(2, 4), keepdims=True) / marginal_product
        )
    ).sum(axis=(0, 2, 4))
    entropy = mutual_info.diagonal()
    parents = _maximum_spanning_forest(
        mutual_info
        * (mutual_info > _MIN_DEPENDENCE * np.minimum.outer(entropy, entropy))
    )

    conditional_counts = (
        pair_counts[:, parents, :, nodes, :].transpose(1, 0, 2, 3).copy()
    )
    is_root = parents == nodes
    conditional_counts[:, is_root] = conditional_counts[:, is_root].sum(
        axis=2, keepdims=True
    )
    log_votes = np.log(
        conditional_counts / conditional_counts.sum(axis=3, keepdims=True)
    )
    return LabelModel(
        np.log(prior),
        parents,
        log_votes,
        (n_correct + _SMOOTHING) / (label_counts.sum() + 2 * _SMOOTHING),
    )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest of the positive-weight edges (Prim's algorithm)."""
    parents = np.arange(len(weights))
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        cut_weights = weights * (~unvisited[:, None] & unvisited)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        if cut_weights[parent, child] <= 0:
            parent = child = unvisited.argmax()
        parents[child], unvisited[child] = parent, False
    return parents
