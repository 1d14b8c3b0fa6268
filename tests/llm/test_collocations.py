"""Tests for mining and scoring frequent phrases."""

import random
import re

import pytest

from portalyard.llm import collocations as mining
from portalyard.llm import queries
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"abcABéÉ",
    "😀",
    "ｚ",
    "new york",
    "The Quick brown fox jumps over",
    "of\tcourse",
    "a a",
    *".,;!\n\r",
]


def make_mixed_rows():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    rows = [
        (rng.choice([i, None]), text, rng.choice(["en", "", None, "und"]))
        for i, text in enumerate(texts)
    ]
    return [*rows, *rows[:20], (900, "tic tac " * 40_000, "long")]


def table(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return df.selectExpr("*", "1 AS run", "2 AS piece", "3 AS count", "4 AS words")


def test_collocations_match_brute_force_and_extension_join_avoids_shuffle(
    spark, monkeypatch
):
    def extend_and_capture_plan(occurrences_df):
        plans.append(
            (joined_df := original_extended(occurrences_df))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return joined_df

    original_extended = mining._extended
    plans = []
    rows = make_mixed_rows()
    monkeypatch.setattr(mining, "_extended", extend_and_capture_plan)
    assert_rows(
        mining.find_collocations(table(spark, rows), 4),
        brute_force.collocations([row[1:] for row in rows], 4),
    )
    assert len(plans) == 4 and all(
        "SortMergeJoin" in plan and not re.search("Exchange|Sort ", plan)
        for plan in plans
    )
    assert spark.sql("SHOW TABLES LIKE 'occurrences*'").isEmpty()


def test_collocations_match_brute_force_above_broadcast_limit_with_lower_nesting_threshold(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(mining, "BROADCAST_GROUPS", 25)
    rows = make_mixed_rows()[:-1]
    expected = brute_force.collocations(
        [row[1:] for row in rows], 3, nested_percent=60, top=25
    )
    assert_rows(
        mining.find_collocations(table(spark, rows), 3, nested_percent=60, top=25),
        expected,
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    count = 10**12 + 7
    left = 10**13 + 1
    right = 3 * 10**12 - 1
    total = 10**16 + 3
    count_exprs = (
        f"array({left}, {count}) AS head_counts",
        f"array({right}, {count}) AS tail_counts",
        f"{count} AS count",
    )
    other_exprs = (
        "'en' AS lang",
        "array('a', 'b') AS words",
        "0 AS longer_count",
        f"{total} AS n_words",
    )
    monkeypatch.setattr(
        mining,
        "frequent_phrases",
        lambda *_: spark.range(1).selectExpr(*count_exprs, *other_exprs),
    )
    assert mining.find_collocations(
        table(spark, [])
    ).first().score == 1000 * count * total // (left * right)


@pytest.mark.parametrize("rows", [[], [(1, "word. " * 200, None)]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert_rows(mining.find_collocations(table(spark, rows)), [])


def test_top_collocations_query_matches_brute_force(spark, corpus):
    expected = list(
        brute_force.collocations(corpus.rows("documents", "text", "lang"), 100)
    )
    assert expected
    assert_rows(queries.top_collocations(spark, corpus.folder), expected)
