"""Tests for bottom-k sketches."""

import random

import pytest
from pyspark.sql import functions as F

from portalyard.llm import fingerprints
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words


def compute_sketch_estimates(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "n int, a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    sketches_df = pairs_df.select(
        "n", fingerprints.sketch("a").alias("a"), fingerprints.sketch("b").alias("b")
    ).orderBy("n")
    metrics = (
        fingerprints.estimate_jaccard(a, b),
        fingerprints.estimate_containment(a, b),
        fingerprints.estimate_distinct_shingles(a),
    )
    return sketches_df.select(*metrics).collect()


def compute_exact_metrics(text_a, text_b):
    a = brute_force.shingles(text_a, 5)
    b = brute_force.shingles(text_b, 5)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_for_short_texts_are_exact(spark):
    texts = [*EDGE_CASE_TEXTS, "a  B", "a b c d e f g", "b c d e f g h i"]
    pairs = [(a, b) for a in texts for b in texts]
    assert compute_sketch_estimates(spark, pairs) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_close_and_unbiased(spark):
    rng, pairs = random.Random(0), []
    for _ in range(60):
        words = random_words(rng, 5000)
        start = rng.randrange(2000)
        pairs.append((" ".join(words[:2000]), " ".join(words[start : start + 3000])))
    errors = [
        (estimate[0] - exact[0], estimate[1] - exact[1], estimate[2] / exact[2] - 1)
        for estimate, exact in zip(
            compute_sketch_estimates(spark, pairs),
            (compute_exact_metrics(*pair) for pair in pairs),
        )
    ]
    for metric_errors, tolerance in zip(zip(*errors), (0.15, 0.2, 0.35)):
        assert (
            max(map(abs, metric_errors)) < tolerance
            and abs(sum(metric_errors)) / len(pairs) < 0.03
        )


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = random_words(random.Random(1), 3000)
    chunks = [
        ("parts", " ".join(words[start : start + 1004])) for start in (0, 1000, 2000)
    ]
    texts_df = spark.createDataFrame(
        [*chunks, ("whole", " ".join(words)), (None, None)],
        "source string, text string",
    )
    sketches_df = fingerprints.with_fingerprints(texts_df)
    first, second, third, full_sketch, _ = (row.sketch for row in sketches_df.collect())
    assert_rows(
        fingerprints.merge_sketches_by_key(sketches_df, ["source"]),
        [("parts", full_sketch), ("whole", full_sketch), (None, [])],
    )
    merged_sketch = fingerprints.merge(
        fingerprints.merge(F.col("a"), F.col("b")), F.col("c")
    )
    assert_rows(
        spark.createDataFrame([(first, second, third)], ["a", "b", "c"]).select(
            merged_sketch
        ),
        [(full_sketch,)],
    )
