"""Batch evaluation of a table of saved searches, ``(request_id, query_text, excluded_text)``, against an index.

Postings are joined to requests on their terms, so the cost scales with the number of matches rather than with documents
times requests. The request terms are also pushed down to the scan, which skips nearly all other data when the index is
sorted by term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.functions.text import tokens
from portalyard.operators.catalog.columns import COLUMN_KEY
from portalyard.operators.joins import join_lookup, join_salted, build_pushdown_filter
from portalyard.operators.ordering import top_per_key
from portalyard.sources.scratch import materialize

# The standard BM25 parameters, and the IDF floor for terms that occur in at least half of the documents.
BM25_K1 = 1.2
BM25_B = 0.75
BM25_MIN_IDF = 1e-6


def join_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Join postings to ``terms`` on the ``term`` column."""
    terms = materialize(terms)
    return join_lookup(
        postings.filter(build_pushdown_filter(terms, "term")),
        terms,
        ["term"],
        spread_by=["resource_id"],
    )


def expand_prefixes(postings: DataFrame, query_prefixes: DataFrame) -> DataFrame:
    """Return ``(prefix, term)`` for each indexed term that starts with a ``prefix`` in ``query_prefixes``."""
    prefixes = materialize(query_prefixes.select("prefix").distinct())
    max_length = prefixes.selectExpr("coalesce(max(length(prefix)), 1)").first()[0]
    prefix_expr = f"explode(transform(sequence(1, least(length(term), {max_length})), n -> left(term, n))) AS prefix"
    vocabulary = postings.select("term").distinct()
    return join_lookup(
        vocabulary.selectExpr("term", prefix_expr),
        prefixes,
        ["prefix"],
        spread_by=["term"],
    )


def search_boolean(
    postings: DataFrame, requests: DataFrame, key: Sequence[str] = ("resource_id",)
) -> DataFrame:
    """Return ``(request_id, key..., n_matches)`` for rows with all of a request's query terms and no excluded term."""
    tokenized = requests.selectExpr(
        "request_id",
        f"array_distinct({tokens('query_text')}) AS wanted",
        f"{tokens('excluded_text')} AS excluded",
    )
    terms = tokenized.selectExpr(
        "*", "explode(array_union(wanted, excluded)) AS term"
    ).selectExpr(
        "term",
        "request_id",
        "size(wanted) AS n_wanted",
        "array_contains(excluded, term) AS is_excluded",
    )
    aggregates = [
        "count(DISTINCT term) AS n_terms",
        "any(is_excluded) AS is_excluded",
        "sum(size(positions)) AS n_uses",
    ]
    match_stats = (
        join_postings(postings, terms)
        .groupBy("request_id", "n_wanted", *key)
        .agg(*to_columns(*aggregates))
    )
    hits = match_stats.filter("n_terms = n_wanted AND NOT is_excluded")
    return hits.selectExpr("request_id", *key, "int(n_uses) AS n_matches")


def search_phrase(column_index: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the catalog columns whose description contains a request's query as an exact phrase of two or more words."""
    phrases = with_column_evaluated_once(
        requests, "phrase", tokens("query_text")
    ).filter("size(phrase) >= 2")
    terms = phrases.selectExpr(
        "request_id", "size(phrase) AS n_words", "posexplode(phrase) AS (word_no, term)"
    )
    # Each matching token implies a start position for the phrase, which matches where all words imply the same one.
    candidate_starts = join_postings(
        column_index.filter("field = 'description'"), terms
    ).selectExpr("*", "explode(transform(positions, at -> at - word_no)) AS start")
    phrase_starts = (
        candidate_starts.groupBy("request_id", *COLUMN_KEY, "n_words", "start")
        .count()
        .filter("count = n_words")
    )
    return phrase_starts.groupBy("request_id", *COLUMN_KEY).agg(
        *to_columns("int(count(*)) AS n_matches", "min(start) AS first_position")
    )


def search_completions(
    resource_index: DataFrame, requests: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` completions of each request's last word, ranked by how many resources contain them."""
    prefixes = requests.selectExpr(
        "request_id", f"try_element_at({tokens('query_text')}, -1) AS prefix"
    ).dropna()
    matches = join_postings(resource_index, expand_prefixes(resource_index, prefixes))
    candidates = matches.groupBy("prefix", "term").agg(
        *to_columns("count(DISTINCT resource_id) AS n_resources")
    )
    top_terms = top_per_key(candidates, ["prefix"], "n_resources DESC, term", n)
    completions = join_salted(prefixes, top_terms, ["prefix"], spread_by=["request_id"])
    return completions.select("request_id", "rank", "term", "n_resources")


def search_ranked(
    resource_index: DataFrame, n_resources: int, requests: DataFrame, n: int = 10
) -> DataFrame:
    """Return each request's top ``n`` resources by BM25 score, among those that contain all of its query terms.

    ``n_resources`` is the size of the whole catalog, including resources with no tokens, which are not in the index.
    """
    tokenized = with_column_evaluated_once(
        requests, "wanted", f"array_distinct({tokens('query_text')})"
    )
    terms = tokenized.selectExpr(
        "request_id", "size(wanted) AS n_wanted", "explode(wanted) AS term"
    )
    doc_lengths = materialize(
        resource_index.groupBy("resource_id").agg(
            *to_columns("sum(size(positions)) AS n_tokens")
        )
    )
    n_tokens = doc_lengths.selectExpr("sum(n_tokens)").first()[0]
    avg_doc_length = n_tokens / n_resources if n_tokens else 1.0

    matches = join_postings(resource_index, terms.select("term").distinct())
    term_freqs = materialize(
        matches.groupBy("term", "resource_id").agg(
            *to_columns("sum(size(positions)) AS f")
        )
    )
    raw_idf = f"ln(({n_resources:d} - count + 0.5D) / (count + 0.5D))"
    idf = f"IF({raw_idf} > 0, {raw_idf}, {BM25_MIN_IDF}D) AS idf"
    weighted_terms = materialize(
        terms.join(term_freqs.groupBy("term").count().selectExpr("term", idf), "term")
    )
    saturation = (
        f"{BM25_K1}D * ({1 - BM25_B}D + {BM25_B}D * n_tokens / {avg_doc_length!r}D)"
    )
    # Sum the per-term scores in sorted order, so that identical documents get exactly the same floating-point score.
    scores = (
        join_lookup(
            term_freqs.join(doc_lengths, "resource_id"),
            weighted_terms,
            ["term"],
            spread_by=["resource_id"],
        )
        .groupBy("request_id", "n_wanted", "resource_id")
        .agg(
            *to_columns(
                f"collect_list(idf * f * {BM25_K1 + 1}D / (f + {saturation})) AS parts"
            )
        )
        .filter("size(parts) = n_wanted")
        .selectExpr(
            "request_id",
            "resource_id",
            "aggregate(sort_array(parts), 0D, (a, b) -> a + b) AS score",
        )
    )
    return top_per_key(scores, ["request_id"], "score DESC, resource_id", n).select(
        "request_id", "rank", "resource_id", "score"
    )
