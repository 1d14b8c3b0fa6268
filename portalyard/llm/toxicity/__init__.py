"""Toxicity scoring with weak supervision.

1. Labeling functions flag texts using word lists, regex patterns, and lexicons mined from any available labels.
2. They are applied to the whole corpus. A generative label model estimates their accuracies and correlations from the
   frequency of each vote pattern.
3. A linear classifier over term features and votes is trained on the label model's posteriors for a mostly unlabelled
   sample of the corpus. This lets it generalise to words that no labeling function covers.

A score depends only on the text. Only the bounded samples and the model parameters are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.llm.batches import (
    map_texts,
    slice_by_bytes,
    sanitize_text,
    with_struct_fields,
)
from portalyard.llm.findings import DOCUMENT_KEY, document_key, numeric_doc_id
from portalyard.llm.logistic import fit_logistic, sigmoid
from portalyard.llm.toxicity.label_model import LabelModel, fit_label_model
from portalyard.llm.toxicity.terms import TermFeatureExtractor, word_features
from portalyard.llm.toxicity.voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunctions,
    mine_lexicons,
)
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize

SAMPLE_TEXTS = 4_000
SAMPLE_BYTES = 12 << 20

_MINED_LEXICONS = 5
_MAX_LABELING_FUNCTIONS = 63
_MIN_TOXIC_TEXTS, _MIN_PRECISION = 3, 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier. ``weights`` covers the term features (``cues``) first, then the labeling function votes."""

    voters: LabelingFunctions
    label_model: LabelModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, _ = _build_features(texts, self.voters, self.cues)
        return sigmoid(np.bincount(rows, self.weights[columns], len(texts)) + self.bias)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5). Null or empty texts score lowest."""
    score = map_texts(lambda texts: pa.array(model.score(texts)), "double")
    scored = with_struct_fields(documents, F.struct(score.alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on ``documents`` and optional ``labels`` with columns ``doc_id`` and ``toxic``.

    Null labels and labels for unknown documents are ignored. Texts are deduplicated, and conflicting labels resolve to
    toxic. With no documents, or no evidence of toxicity, the model classifies every text as clean.

    Lexicon mining and classifier training draw on four samples: labelled toxic, labelled clean, flagged by a labeling
    function, and unflagged. Each is capped at ``sample_texts`` texts and ``sample_bytes``; texts are never truncated.
    """
    texts = repartition_small_scan(
        documents.select(*document_key(), sanitize_text().alias("text"))
    )
    raw_labels = (
        texts.selectExpr("doc_id", "0 AS toxic").limit(0) if labels is None else labels
    )
    doc_labels = (
        raw_labels.filter("doc_id IS NOT NULL")
        .groupBy(numeric_doc_id())
        .agg(F.expr("max(int(int(toxic) != 0)) AS toxic"))
    )
    doc_metadata = texts.select(
        *DOCUMENT_KEY, F.octet_length("text").alias("size")
    ).join(doc_labels, "doc_id", "left")
    dedup_aggs = (F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    deduplicated = materialize(
        doc_metadata.groupBy("text_hash", "size").agg(*dedup_aggs)
    )

    def sample(candidates: DataFrame) -> pa.Array:
        return _sample_texts(texts, candidates, sample_texts, sample_bytes)

    toxic = sample(deduplicated.filter("toxic = 1"))
    clean = sample(deduplicated.filter("toxic = 0"))
    labelled = pa.chunked_array([toxic, clean])
    is_toxic = np.arange(len(toxic) + len(clean)) < len(toxic)
    labeling_functions = _build_labeling_functions(
        labelled, is_toxic, lexicons, patterns
    )

    text_votes = materialize(
        deduplicated.join(_compute_votes(texts, labeling_functions), "text_hash")
    )
    vote_patterns = text_votes.groupBy("votes", F.col("toxic").alias("label")).count()
    label_model = fit_label_model(
        materialize(vote_patterns), len(labeling_functions.names)
    )

    unlabelled = [
        sample(text_votes.filter(f"toxic IS NULL AND votes {op} 0"))
        for op in ("!=", "=")
    ]
    posteriors = (
        label_model.posterior(
            _build_features(batch, labeling_functions, labeling_functions.cues)[2]
        )
        for batch in unlabelled
    )
    train_texts = pa.chunked_array([toxic, clean, *unlabelled])
    targets = np.concatenate([is_toxic, *posteriors])
    vocabulary = _discriminative_term_features(train_texts, targets)
    rows, columns, _ = _build_features(train_texts, labeling_functions, vocabulary)
    weights, bias = fit_logistic(
        rows, columns, len(vocabulary) + len(labeling_functions.names), targets
    )
    pa.default_memory_pool().release_unused()
    return ToxicityModel(labeling_functions, label_model, vocabulary, weights, bias)


def _sample_texts(
    texts: DataFrame, candidates: DataFrame, max_texts: int, max_bytes: int
) -> pa.Array:
    """Collect the candidate texts with the smallest hashes, up to ``max_texts`` and ``max_bytes``."""
    ranked = (
        candidates.filter(candidates["size"] <= max_bytes)
        .orderBy("text_hash")
        .limit(max_texts)
        .toArrow()
    )
    sample_keys = ranked.select(DOCUMENT_KEY)[
        : int(np.searchsorted(np.cumsum(ranked["size"]), max_bytes, side="right"))
    ]
    if not len(sample_keys):
        return pa.array([], pa.string())
    sampled = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(sample_keys)),
        DOCUMENT_KEY,
        "semi",
    )
    collected = (
        sampled.select("text_hash", "text").distinct().toArrow().sort_by("text_hash")
    )
    return collected["text"].combine_chunks().cast(pa.string())


def _frequent_term_features(texts: pa.ChunkedArray, mask: np.ndarray) -> np.ndarray:
    """Return the sorted term features that occur in at least ``_MIN_TOXIC_TEXTS`` of the texts selected by ``mask``."""
    occurrences = [np.zeros(0, np.uint64)]
    for rows in slice_by_bytes(texts):
        features, counts = np.unique(
            TermFeatureExtractor().find(texts[rows].filter(mask[rows])).cues,
            return_counts=True,
        )
        occurrences.append(np.repeat(features, np.minimum(counts, _MIN_TOXIC_TEXTS)))
    occurrences = np.concatenate(occurrences)
    occurrences.sort()
    shifted = occurrences[_MIN_TOXIC_TEXTS - 1 :]
    return np.unique(shifted[shifted == occurrences[: len(shifted)]])


def _discriminative_term_features(
    texts: pa.ChunkedArray, targets: np.ndarray
) -> np.ndarray:
    """Return the sorted term features that occur in several toxic texts and predict toxicity with high precision."""
    features = _frequent_term_features(texts, targets >= 0.5)
    extractor = TermFeatureExtractor(features)
    toxic_counts = np.zeros(len(features))
    total_counts = np.zeros(len(features))
    for rows in slice_by_bytes(texts):
        text_indices, feature_indices = extractor.find(texts[rows]).numbered(features)
        toxic_counts += np.bincount(
            feature_indices, targets[rows][text_indices], len(features)
        )
        total_counts += np.bincount(feature_indices, minlength=len(features))
    # Toxic texts are oversampled, so a feature's precision must be well above the sample's base rate.
    base_rate = targets.sum() / max(1, len(targets))
    return features[
        toxic_counts > total_counts * (base_rate + _MIN_PRECISION * (1 - base_rate))
    ]


def _build_labeling_functions(
    labelled: pa.ChunkedArray,
    is_toxic: np.ndarray,
    lexicons: Mapping[str, str],
    patterns: Mapping[str, str],
) -> LabelingFunctions:
    candidates = _discriminative_term_features(labelled, is_toxic.astype(float))
    mined_lexicons = mine_lexicons(
        TermFeatureExtractor(candidates).find(labelled),
        candidates,
        is_toxic,
        _MINED_LEXICONS,
    )
    word_lists = {**lexicons, "any": " ".join(lexicons.values())}
    seed_lexicons = {
        name: word_features(words.split()) for name, words in word_lists.items()
    }
    labeling_functions = LabelingFunctions(
        seed_lexicons
        | {f"mined_{i}": features for i, features in enumerate(mined_lexicons)},
        patterns,
    )
    if len(labeling_functions.names) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"These lexicons and patterns make {len(labeling_functions.names)} voters; at most {_MAX_LABELING_FUNCTIONS} fit."
        )
    return labeling_functions


def _build_features(
    texts: pa.Array, labeling_functions: LabelingFunctions, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and column indices of the sparse binary feature matrix, plus the dense vote matrix."""
    term_features = TermFeatureExtractor(
        np.concatenate([vocabulary, labeling_functions.cues])
    ).find(texts)
    votes = labeling_functions.vote(texts, term_features)
    (rows, columns), (vote_rows, vote_columns) = term_features.numbered(
        vocabulary
    ), np.nonzero(votes)
    return (
        np.concatenate([rows, vote_rows]),
        np.concatenate([columns, vote_columns + len(vocabulary)]),
        votes,
    )


def _compute_votes(
    texts: DataFrame, labeling_functions: LabelingFunctions
) -> DataFrame:
    """Return ``(text_hash, votes)`` per distinct text. ``votes`` is a bitmask with one bit per labeling function."""
    extractor = TermFeatureExtractor(labeling_functions.cues)
    bit_masks = 1 << np.arange(len(labeling_functions.names))
    votes = map_texts(
        lambda batch: pa.array(
            labeling_functions.vote(batch, extractor.find(batch)) @ bit_masks
        ),
        "bigint",
    )
    return texts.select("text_hash", votes.alias("votes")).distinct()
