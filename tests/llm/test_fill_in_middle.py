"""Tests for fill-in-the-middle (FIM) samples and the skip lists that locate their split points."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portalyard.llm import queries
from portalyard.llm.fill_in_middle import Sentinels, restored, with_fill_in_middle
from portalyard.llm.hashing import RaggedArray, counts_to_offsets
from portalyard.llm.skip_list import SkipLists
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_overlapping_documents

FRAGMENTS = [
    "<",
    "P",
    "S",
    "M",
    ">",
    "<S",
    "M>",
    "word",
    "Z",
    "@",
    "[",
    "`",
    "{",
    "é",
    "😀",
    " ",
    "\n",
    "\r\n",
]
UNIT_PATTERNS = {
    "token": r"[A-Za-z]+|[^A-Za-z]",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(1, 9), max_size=200), min_size=1, max_size=5),
    st.integers(0, 99),
)
def test_skip_list_maps_every_rank_to_its_offset_for_any_seed(texts, seed):
    widths = RaggedArray(
        np.array([width for text in texts for width in text], int),
        counts_to_offsets(list(map(len, texts))),
    )
    expected = [
        (i, *pair)
        for i, text in enumerate(texts)
        for pair in enumerate(accumulate(text, initial=0))
    ]
    text_indices, ranks, offsets = np.array(expected).T
    assert (
        SkipLists(widths, seed).offsets(text_indices, ranks).tolist()
        == offsets.tolist()
    )


def test_upper_skip_list_levels_are_sparser_and_preserve_unit_and_code_point_totals():
    skip_lists = SkipLists(RaggedArray(np.full(100_000, 3), np.array([0, 100_000])))
    assert 4 <= len(skip_lists.lanes) <= 12 and len(skip_lists.lanes[1].units) < 15_000
    assert all(
        (lane.units.sum(), lane.code_points.sum()) == (100_000, 300_000)
        for lane in skip_lists.lanes
    )
    with pytest.raises(IndexError):
        skip_lists.offsets(np.array([0]), np.array([100_001]))


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_samples_match_brute_force_and_round_trip(spark, unit):
    rng = random.Random(0)
    rows = [
        (1000 + i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))))
        for i in range(1500)
    ]
    rows += [*make_overlapping_documents(3), (9000, "très long 😀\n" * 100_000)]
    samples_df = with_fill_in_middle(documents(spark, rows), unit=unit)
    output_columns = (
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "sample",
    )
    result_df = samples_df.select(
        *output_columns, restored(samples_df["sample"], samples_df.form)
    )
    assert_rows(result_df, brute_force.fill_in_middle(rows, UNIT_PATTERNS[unit]))


def test_supports_custom_sentinels_and_seeds(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "§")
    documents_df = documents(spark, [(i, "a <P> b c. d <|") for i in range(50)])
    epoch_dfs = [
        with_fill_in_middle(documents_df, seed, percent=100, sentinels=sentinels)
        for seed in (1, 2)
    ]
    assert epoch_dfs[0].intersect(epoch_dfs[1]).count() < 10
    combined_df = epoch_dfs[0].union(epoch_dfs[1])
    restored_df = combined_df.select(
        "form", restored(combined_df["sample"], combined_df.form, sentinels)
    ).distinct()
    assert_rows(restored_df, [("psm", "a <P> b c. d <|"), ("spm", "a <P> b c. d <|")])


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("", "a", "b"), ("ab", "bc", "d"), ("aa", "b", "c")]
)
def test_rejects_empty_or_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_fill_in_middle_samples_query_matches_brute_force(spark, corpus):
    expected = brute_force.fill_in_middle(corpus.documents)
    expected_hashed = [
        (*row[:-2], *map(brute_force.sha256, row[-2:])) for row in expected
    ]
    assert_rows(queries.fill_in_middle_samples(spark, corpus.folder), expected_hashed)
