"""Tests for passage-level and byte-level substring deduplication."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portalyard.llm import queries, segments, suffix_dedup
from portalyard.llm.hashing import utf8_bytes
from portalyard.llm.induced_sort import permuted_lcp_array, phi_array, suffix_array
from portalyard.llm.relative_lz import find_duplicate_spans, remove_earlier_passages
from portalyard.llm.segments import SegmentMatches, RepeatRule, find_repeated_spans
from portalyard.llm.suffix_automaton import SuffixAutomaton
from portalyard.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edited,
    random_words,
    make_overlapping_documents,
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=80)
    | st.lists(st.integers(1, 300), max_size=40)
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    text = [*symbols, 0]
    order = suffix_array(np.array(text, np.uint16))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    phi = phi_array(order)
    expected_lcp = [
        len(os.path.commonprefix([symbols[start:], symbols[prev:]]))
        for start, prev in enumerate(phi)
    ]
    assert permuted_lcp_array(np.array(text), phi).tolist() == expected_lcp


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=25), max_size=4),
    st.text("abcd", max_size=40),
    st.integers(1, 6),
)
def test_duplicate_spans_cover_exactly_the_previously_seen_windows(
    prior_docs, text, window
):
    automaton = SuffixAutomaton()
    for doc in prior_docs:
        automaton.add(doc)
    actual = (
        (start, end - start)
        for start, end in find_duplicate_spans(automaton, text, window)
    )
    expected = (
        (i, window)
        for i, ngram in enumerate(brute_force.sliding_windows(text, window))
        if any(ngram in doc for doc in prior_docs)
    )
    assert brute_force.coverage_mask(len(text), actual) == brute_force.coverage_mask(
        len(text), expected
    )


@pytest.mark.parametrize(("window", "block"), [(9, 100_000), (9, 40), (1, 10)])
def test_removes_duplicate_passages_regardless_of_block_size(
    spark, as_if_huge, window, block
):
    rows = [
        *make_overlapping_documents(window + block),
        *((900 + i, f"own{i} " + "tic tac " * (90 - i)) for i in range(20)),
    ]
    deduped_df = remove_earlier_passages(documents(spark, rows), window, block)
    assert_rows(
        deduped_df.select("doc_id", "n_words", "n_removed", "kept_text"),
        brute_force.find_duplicate_passages(rows, window),
    )


@pytest.mark.parametrize(("window", "block"), [(40, 100_000), (40, 150), (2, 1000)])
def test_removes_repeated_bytes_regardless_of_block_size(spark, window, block):
    rows = [
        *make_overlapping_documents(window + block),
        (900, "period " * 1500),
        (901, "q" * (window + 1)),
        (902, "r" * window),
    ]
    deduped_df = remove_repeated_bytes(documents(spark, rows), window, block)
    result_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    )
    assert_rows(result_df, brute_force.find_repeated_bytes(rows, window))


def test_removes_duplicates_at_any_offset_in_very_long_texts(spark):
    words = random_words(random.Random(5), 140_000, vocabulary=10**6)
    texts = [
        words,
        ["lead", *words[60_000:135_000], "x", *words[:49]],
        words[65_500:65_560],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    word_dedup_df = remove_earlier_passages(documents(spark, rows)).select(
        "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert_rows(word_dedup_df, brute_force.find_duplicate_passages(rows, 50))
    byte_dedup_df = remove_repeated_bytes(documents(spark, rows)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_rows(
        byte_dedup_df, (row[:3] for row in brute_force.find_repeated_bytes(rows, 200))
    )


def test_removes_entire_single_word_run_after_shorter_occurrence(spark):
    rows = [
        (1, "a " * 60),
        (2, "a " * 200_000),
        (3, "b " * 49),
        (4, "x " + "b " * 9_000 + "a " * 9_000 + "y"),
    ]
    deduped_df = remove_earlier_passages(documents(spark, rows)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert_rows(
        deduped_df, (row[:3] for row in brute_force.find_duplicate_passages(rows, 50))
    )


def test_boilerplate_line_does_not_create_oversized_blocks(spark):
    def assert_block_sizes(blocks, window):
        assert all(
            sum(len(segment.content) for segment in block) <= 2000 for block in blocks
        )
        return [
            SegmentMatches(segment, [], []) for block in blocks for segment in block
        ]

    rng = random.Random(0)
    boilerplate = "the same short line in all of them"
    rows = [
        (i, " ".join([*random_words(rng, 9), boilerplate, *random_words(rng, 9)]))
        for i in range(600)
    ]
    rule = RepeatRule(
        60, utf8_bytes, bytes, bytes, first_stays=False, search=assert_block_sizes
    )
    assert find_repeated_spans(documents(spark, rows), rule, block_units=2000).isEmpty()


SKEWED_GROUP_CASES = {
    "exact copies": (lambda rng, base_words: base_words, 0.01),
    "near copies": (lambda rng, base_words: edited(rng, base_words, 1), 1.5),
    "a shared passage": (
        lambda rng, base_words: [
            *random_words(rng, 40),
            *base_words[:60],
            *random_words(rng, 40),
        ],
        1.0,
    ),
}


@pytest.mark.parametrize("group", SKEWED_GROUP_CASES)
def test_skewed_group_keeps_block_and_join_sizes_bounded(spark, monkeypatch, group):
    def search_with_size_check(blocks, window):
        assert all(
            sum(segment.length for segment in block) <= 20_000 for block in blocks
        )
        return search_shard(blocks, window)

    def shared_segments_spy(*args):
        shared_df = shared_segments(*args)
        join_sizes.append(shared_df.selectExpr("explode(segments)").count())
        return shared_df

    search_shard = suffix_dedup._search_shard
    shared_segments = segments._shared_segments
    join_sizes = []
    monkeypatch.setattr(suffix_dedup, "_search_shard", search_with_size_check)
    monkeypatch.setattr(segments, "_shared_segments", shared_segments_spy)
    (make_variant, max_join_ratio), rng = SKEWED_GROUP_CASES[group], random.Random(1)
    base_words = random_words(rng, 140)
    rows = [(i, " ".join(make_variant(rng, base_words))) for i in range(800)]
    deduped_df = remove_repeated_bytes(documents(spark, rows), block_bytes=20_000)
    expected = (row[:3] for row in brute_force.find_repeated_bytes(rows, 200))
    assert_rows(deduped_df.select("doc_id", "n_bytes", "n_removed"), expected)
    # Any text yields roughly one segment per 68 bytes.
    assert max(join_sizes) <= max_join_ratio * sum(len(text) for _, text in rows) / 68


def test_numeric_ids_are_required_only_for_order_dependent_deduplication(spark):
    df = spark.createDataFrame(
        [("a", "one two three"), ("b", "one two four"), ("7", "five")],
        ["doc_id", "text"],
    )
    assert_rows(
        remove_repeated_bytes(df, 8).select("doc_id", "n_removed"),
        [("7", 0), ("a", 8), ("b", 8)],
    )
    with pytest.raises(Exception, match="doc_id must be a number"):
        remove_earlier_passages(df, 2)


def test_earlier_passages_report_matches_brute_force(spark, corpus):
    expected = brute_force.find_duplicate_passages(corpus.documents, 50)
    expected_hashed = [
        (*row, brute_force.sha256(kept_text)) for *row, kept_text in expected
    ]
    assert_rows(queries.earlier_passages(spark, corpus.folder), expected_hashed)


def test_repeated_bytes_report_matches_brute_force(spark, corpus):
    expected = brute_force.find_repeated_bytes(corpus.documents, 200)
    expected_hashed = [
        (*row, brute_force.sha256(kept_bytes)) for *row, kept_bytes in expected
    ]
    assert_rows(queries.repeated_bytes(spark, corpus.folder), expected_hashed)
