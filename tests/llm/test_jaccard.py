"""Tests for the exact Jaccard similarity join."""

import random

import pytest

from portalyard.llm import jaccard, queries
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edited,
    random_words,
    make_overlapping_documents,
)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_groups_match_brute_force(spark, width, percent):
    rows = make_overlapping_documents(percent)
    groups_df = jaccard.jaccard_groups(documents(spark, rows), width, percent / 100)
    assert_rows(groups_df, brute_force.jaccard_groups(rows, width, percent))


def test_finds_all_pairs_at_or_above_threshold(spark, as_if_huge):
    texts = [text for _, text in make_overlapping_documents(3)] + [
        " ".join(map(str, range(n))) for n in (16, 17, 20)
    ]
    first_id_by_set = {}
    for doc_id, text in enumerate(texts):
        first_id_by_set.setdefault(brute_force.shingles(text, 1), doc_id)
    membership_df, pairs_df = jaccard.jaccard_pairs(
        documents(spark, list(enumerate(texts))), 1, 0.85
    )
    shingle_sets = [brute_force.shingles(text, 1) for text in texts]
    assert_rows(
        membership_df,
        [
            (doc_id, first_id_by_set[shingle_set])
            for doc_id, shingle_set in enumerate(shingle_sets)
            if shingle_set
        ],
    )
    ids = list(first_id_by_set.values())
    expected = [
        (ids[a], ids[b], similarity)
        for (a, b), similarity in brute_force.find_similar_pairs(
            list(first_id_by_set), 85
        ).items()
    ]
    assert (len(texts) - 2, len(texts) - 1, 0.85) in expected
    assert_rows(pairs_df, expected)


def test_large_near_duplicate_group_keeps_one_row_with_linear_candidate_count(
    spark, monkeypatch
):
    rng = random.Random(1)
    candidate_counts = []
    original_verify = jaccard._verify
    base_words = random_words(rng, 200)
    rows = [
        (
            i,
            " ".join(
                edited(rng, base_words, 1) if i % 3 == 1 else random_words(rng, 50)
            ),
        )
        for i in range(1800)
    ]

    def count_and_verify(index, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verify(index, pairs_df)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    deduplicated_df = jaccard.drop_near_duplicates(documents(spark, [*rows, *rows[:3]]))
    assert_rows(
        deduplicated_df, [row for row in rows if row[0] == 1 or row[0] % 3 != 1]
    )
    assert sum(candidate_counts) < 5 * 600


def test_near_duplicate_groups_query_matches_brute_force(spark, corpus):
    expected = brute_force.jaccard_groups(corpus.documents, 4, 85)
    assert_rows(queries.near_duplicate_groups(spark, corpus.folder), expected)
