"""Result pages for saved searches across resources and their columns, matched using only the two indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.functions.text import tokens
from portalyard.operators.joins import join_salted
from portalyard.operators.ordering import top_per_key
from portalyard.operators.search.saved import expand_prefixes, join_postings
from portalyard.sources.scratch import materialize

_HIT_KEY = ["request_id", "resource_id"]


def _match_request_terms(postings: DataFrame, requests: DataFrame) -> DataFrame:
    """Map each term to the query words it matches, as ``(term, request_id, n_words, word_nos, is_excluded)``."""
    tokenized = with_column_evaluated_once(
        requests, "words", tokens("query_text")
    ).filter("size(words) > 0")
    request_cols = ["request_id", "size(words) AS n_words"]
    words = tokenized.selectExpr(*request_cols, "posexplode(words) AS (word_no, term)")
    prefixes = words.filter("word_no = n_words - 1").withColumnRenamed("term", "prefix")
    completions = join_salted(
        expand_prefixes(postings, prefixes), prefixes, ["prefix"], spread_by=["term"]
    )
    excluded = tokenized.selectExpr(
        *request_cols,
        "int(NULL) AS word_no",
        f"explode({tokens('excluded_text')}) AS term",
    )
    request_terms = (
        words.filter("word_no < n_words - 1")
        .unionByName(completions.drop("prefix"))
        .unionByName(excluded)
    )
    return request_terms.groupBy("term", "request_id", "n_words").agg(
        *to_columns(
            "collect_set(word_no) AS word_nos", "any(word_no IS NULL) AS is_excluded"
        )
    )


def result_pages(
    resource_index: DataFrame,
    column_index: DataFrame,
    resources: DataFrame,
    requests: DataFrame,
    page_size: int = 10,
) -> DataFrame:
    """Return the top hits for each request, ranked by most phrase matches, then most term matches, then lowest ID.

    A hit contains every query word, and no excluded word, across its own fields and those of its columns. The last word
    is matched as a prefix, since the user may still be typing; ``completions`` lists the hit's tokens with that prefix.
    ``n_phrases`` counts the occurrences of the whole query as a phrase within a single field, and ``n_hits`` is the
    request's total number of hits.
    """
    postings = resource_index.selectExpr("*", "0 AS field_number").unionByName(
        column_index
    )
    matches = materialize(
        join_postings(postings, _match_request_terms(postings, requests))
    )
    aggregates = to_columns(
        "size(array_distinct(flatten(collect_set(word_nos)))) = n_words AND NOT any(is_excluded) AS is_hit",
        "int(sum(size(positions))) AS n_matches",
        "sort_array(collect_set(term) FILTER (WHERE array_contains(word_nos, n_words - 1))) AS completions",
    )
    hits = matches.groupBy(*_HIT_KEY, "n_words").agg(*aggregates).filter("is_hit")

    # Each matching token implies a start position for the phrase, which matches where all words imply the same one.
    starts_expr = "flatten(transform(word_nos, word_no -> transform(positions, at -> at - word_no)))"
    candidate_starts = matches.selectExpr("*", f"explode({starts_expr}) AS start")
    phrase_starts = (
        candidate_starts.groupBy(*_HIT_KEY, "n_words", "field_number", "field", "start")
        .count()
        .filter("count = n_words")
    )
    phrase_counts = phrase_starts.groupBy(*_HIT_KEY).agg(
        *to_columns("int(count(*)) AS n_phrases")
    )
    scored = materialize(
        hits.join(phrase_counts, _HIT_KEY, "left").fillna(0, ["n_phrases"])
    )

    page = top_per_key(
        scored, ["request_id"], "n_phrases DESC, n_matches DESC, resource_id", page_size
    )
    with_totals = page.join(
        scored.groupBy("request_id").agg(*to_columns("count(*) AS n_hits")),
        "request_id",
    )
    with_names = with_totals.join(
        resources.select("resource_id", "name"), "resource_id"
    )
    return with_names.select(
        "request_id",
        "rank",
        "resource_id",
        "name",
        "n_phrases",
        "n_matches",
        "completions",
        "n_hits",
    )
