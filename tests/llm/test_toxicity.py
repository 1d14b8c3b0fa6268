"""Tests for weakly supervised toxicity scoring. All abusive texts here are synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from portalyard.llm import queries
from portalyard.llm.hashing import ALPHANUMERIC, mix64, words
from portalyard.llm.toxicity import fit_toxicity
from portalyard.llm.toxicity.label_model import fit_label_model
from portalyard.llm.toxicity.voters import PATTERNS
from portalyard.sources.scratch import materialize
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import documents, random_words


def test_label_model_recovers_accuracies_and_dependencies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.9, 0.85, 0.8, 0.9, 0.75, 0.85, 0.8, 0.65])
    y_true = rng.random(40_000) < 0.3
    votes = y_true[:, None] ^ (rng.random((len(y_true), len(accuracies))) > accuracies)
    votes = np.column_stack([votes, *[votes[:, -1]] * 5])
    patterns, counts = np.unique(votes @ (1 << np.arange(13)), return_counts=True)
    vote_counts_df = spark.createDataFrame(
        zip(patterns.tolist(), counts.tolist()), "votes bigint, count bigint"
    )
    model = fit_label_model(
        materialize(vote_counts_df.selectExpr("*", "int(NULL) AS label")), 13
    )
    assert model.accuracies[:8] == pytest.approx(accuracies, abs=0.03)
    dependencies = [
        (parent, voter) for voter, parent in enumerate(model.parents) if parent != voter
    ]
    assert len(dependencies) == 5 and min(map(min, dependencies)) == 7
    assert (
        ((model.posterior(votes) > 0.5) == y_true).mean()
        > 0.97
        > ((votes.mean(axis=1) > 0.5) == y_true).mean()
    )


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        toxic_words = (
            [*rng.sample(["idiot", "scum", "stupid", "moron"], 2), "grobnik"]
            if doc_id % 6 == 0
            else []
        )
        rows.append(
            (doc_id, " ".join(random_words(rng, 40, vocabulary=300) + toxic_words))
        )
    model = fit_toxicity(documents(spark, rows))
    empty, clean, learned, toxic = model.score(
        pa.array(["", "w1 w2", "w1 grobnik", rows[0][1] + " w7" * 50_000])
    )
    assert empty <= clean < learned and clean < 0.1 and toxic > 0.9


def test_fit_handles_dirty_labels_and_small_samples(spark):
    rows = [(i, f"text {i} " + "zorblat " * (i % 2)) for i in range(80)] + [
        (None, None),
        (1, ""),
    ]
    labels = [(i, i % 2) for i in range(70)] + [(1, 0), (2, None), (None, 1), (999, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id int, toxic int")
    model = fit_toxicity(documents(spark, rows), labels_df, sample_texts=20)
    assert (model.score(pa.array(["a ZORBLAT!", "a text"])) >= 0.5).tolist() == [
        True,
        False,
    ]


def test_held_out_labels_do_not_leak_into_scores(spark, small_corpus, tmp_path):
    queries.read_table(spark, small_corpus.folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = queries.read_table(spark, small_corpus.folder, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    scores = [
        rows_of(queries.toxicity_scores(spark, folder))
        for folder in (small_corpus.folder, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def extract_reference_features(text):
    """Return hashed features for each word and 4- to 8-byte stem, one per occurrence up to a maximum of three."""
    tokens = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())
    stems = [
        int.from_bytes(word[:n], "little")
        for word in tokens
        for n in range(4, min(9, len(word)))
    ]
    hashed = (
        mix64(np.array(stems, np.uint64)),
        words(pa.array(tokens, pa.binary()), ALPHANUMERIC).hashes.values,
    )
    terms = Counter(
        2 * (value >> 21) + is_word
        for is_word, hashes in enumerate(hashed)
        for value in hashes.tolist()
    )
    return {4 * term + level for term, n in terms.items() for level in range(min(n, 3))}


def test_toxicity_report_matches_reference_scoring(spark, corpus, monkeypatch):
    def fit_toxicity_spy(*args):
        models.append(fit_toxicity(*args))
        return models[-1]

    models, expected = [], []
    monkeypatch.setattr(queries, "fit_toxicity", fit_toxicity_spy)
    scored_df, (model,) = queries.toxicity_scores(spark, corpus.folder), models
    lexicons = [
        set(feature_ids.tolist()) for feature_ids in model.voters._lexicons.values()
    ]
    for doc_id, text in corpus.documents:
        feature_ids = extract_reference_features(text)
        votes = [
            len(feature_ids & lexicon) >= min_matches
            for lexicon in lexicons
            for min_matches in (1, 2, 3)
        ]
        votes += [
            bool(re.search(pattern, text, re.ASCII)) for pattern in PATTERNS.values()
        ]
        features = [
            feature_id in feature_ids for feature_id in model.cues.tolist()
        ] + votes
        score = 1 / (1 + math.exp(-model.bias - math.fsum(model.weights[features])))
        expected.append(
            (
                doc_id,
                zlib.crc32(str(doc_id).encode()) % 5 == 0,
                score,
                int(score >= 0.5),
            )
        )
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 2
    assert_rows(scored_df, expected)


def test_held_out_precision_and_recall(spark, large_corpus):
    labels = dict(large_corpus.rows("labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, large_corpus.folder).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    tp = pairs.count((1, 1))
    assert (
        tp / (tp + pairs.count((1, 0))) > 0.9 and tp / (tp + pairs.count((0, 1))) > 0.9
    )
