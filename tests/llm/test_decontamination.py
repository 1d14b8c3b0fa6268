"""Tests for detecting and removing benchmark contamination."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from portalyard.llm import decontamination, hashing, queries
from portalyard.llm.decontamination import decontaminate
from portalyard.llm.window_filter import WindowFilter
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, random_words, make_overlapping_documents

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    ("coverage", "block_bytes"),
    [(1.0, 1 << 20), (1.0, 900), (0.5, 1 << 20), (0.5, 900)],
)
def test_hits_match_brute_force_for_any_block_size(spark, coverage, block_bytes):
    rng = random.Random(block_bytes)
    rows = make_overlapping_documents(7)
    source_rows = rng.sample(rows[:120], 40)
    passages = [
        text.split()[rng.randrange(9) :][: rng.randint(1, 25)]
        for _, text in source_rows
    ]
    items = [(i % 35, ", ".join(words).upper()) for i, words in enumerate(passages)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "only null"),
        (101, None),
        (102, "?!"),
        (103, "É ß"),
    ]
    result_df = decontaminate(
        documents(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        10,
        coverage,
        block_bytes,
    )
    expected = brute_force.benchmark_overlap(
        rows, items, lambda n_words: min(10, math.ceil(coverage * n_words))
    )
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


@pytest.mark.parametrize(("sized_for", "n_clean_passed"), [(1200, 0), (1, 100)])
def test_window_filter_has_no_false_negatives_even_over_capacity(
    sized_for, n_clean_passed
):
    rng = random.Random(0)
    window_filter = WindowFilter(sized_for)
    items = [[f"item{item}word{n}" for n in range(30)] for item in range(40)]
    widths = np.arange(40) % 10 + 1
    clean = [random_words(rng, 50) for _ in range(100)]
    contaminated = [
        text[:20] + item[-width:] for text, item, width in zip(clean, items, widths)
    ]

    def hash_words(texts):
        return hashing.words(pa.array(map(" ".join, texts))).hashes

    window_filter.add(hash_words(items), widths)
    assert (
        window_filter.may_hit(hash_words(contaminated)).all()
        and not window_filter.may_hit(hash_words([[]])).any()
    )
    assert window_filter.may_hit(hash_words(clean)).sum() == n_clean_passed


def test_multiple_blocks_scan_only_contaminated_documents(spark, monkeypatch):
    rng = random.Random(0)
    original_scan = decontamination._scan_shares
    scanned_rows = []
    items = [
        (item, " ".join(f"item{item}word{n}" for n in range(40))) for item in range(6)
    ]
    rows = [(100 + i, " ".join(random_words(rng, 50))) for i in range(200)] + items[::2]

    def record_and_scan(texts_df, *args):
        scanned_rows.extend(texts_df.select("block", "doc_id").collect())
        return original_scan(texts_df, *args)

    monkeypatch.setattr(decontamination, "_scan_shares", record_and_scan)
    result_df = decontaminate(
        documents(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        block_bytes=1000,
    )
    assert_rows(
        result_df.filter("contaminated").select("doc_id", "n_hit"),
        [(0, 40), (2, 40), (4, 40)],
    )
    assert sorted(scanned_rows) == [(0, 0), (0, 2), (1, 4)]


def test_multiple_blocks_are_indexed_on_executors_with_skewed_passage(
    spark, as_if_huge, monkeypatch
):
    items = [
        (item, " ".join(f"item{item}word{n}" for n in range(40))) for item in range(6)
    ]
    rows = [(i, f"{items[0][1]} own{i} {items[i % 6][1]}") for i in range(30)]
    corpus_df = documents(spark, rows)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    original_collect = type(benchmark_df).collect

    def assert_no_text_and_collect(df):
        assert "text" not in df.columns
        return original_collect(df)

    monkeypatch.setattr(type(benchmark_df), "collect", assert_no_text_and_collect)
    monkeypatch.setattr(decontamination, "_ROUTED_BYTES", 5000, raising=False)
    result_df = decontaminate(corpus_df, benchmark_df, block_bytes=1000)
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force.benchmark_overlap(rows, items),
    )


def test_removes_only_matched_words(spark):
    documents_df = documents(
        spark, [(1, "Né à:\nWhat IS two, plus two? Four."), (2, "What is  two?")]
    )
    result_df = decontaminate(
        documents_df, spark.createDataFrame([(7, "what is two plus two")], ITEMS_SCHEMA)
    )
    assert_rows(
        result_df.select("contaminated", "clean_text"),
        [(True, "Né à:\n? Four."), (False, "What is  two?")],
    )


def test_empty_benchmark_matches_nothing(spark):
    result_df = decontaminate(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert_rows(
        result_df.select("n_words", "n_hit", "item_ids", "clean_text"),
        [(2, 0, [], "a b")],
    )


def test_benchmark_overlap_query_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.benchmark_overlap(
            corpus.documents, corpus.rows("benchmark", "item_id", "text")
        )
    ]
    assert_rows(queries.benchmark_overlap(spark, corpus.folder), expected)
