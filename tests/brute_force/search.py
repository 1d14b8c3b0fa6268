"""Brute-force reference implementations of inverted indexes and full-text search."""

import math
from collections import Counter

from tests.brute_force.terms import (
    columns,
    get_final_resources,
    highlight,
    member,
    stored,
    tokens,
)


def _build_postings(key, text_fields):
    rows = []
    for field, text in text_fields.items():
        positions = {}
        for position, term in enumerate(tokens(text)):
            positions.setdefault(term, []).append(position)
        rows += [(*key, field, *posting) for posting in positions.items()]
    return rows


def _get_text_fields(envelope):
    return {
        field: member(envelope, f"resource.{field}")
        for field in ("name", "description")
    }


def document(envelope):
    return [
        token for text in _get_text_fields(envelope).values() for token in tokens(text)
    ]


def _build_search_documents(tables):
    return {
        resource_id: document(resource.value)
        for resource_id, resource in stored(tables).items()
    }


def is_match(words, request):
    query_terms = set(tokens(request["query_text"]))
    return (
        bool(query_terms)
        and query_terms <= set(words)
        and not set(tokens(request["excluded_text"])) & set(words)
    )


def find_phrase_starts(words, phrase):
    return [
        start
        for start in range(len(words))
        if phrase and words[start : start + len(phrase)] == phrase
    ]


def _build_resource_index(resources):
    return [
        row
        for r in resources.values()
        for row in _build_postings([r.id], _get_text_fields(r.value))
    ]


def _build_column_index(resources):
    return [
        row
        for r in resources.values()
        for c in columns(r.value)
        for row in _build_postings(
            [r.id, c.number],
            {f: getattr(c, f) for f in ("field_name", "name", "description")},
        )
    ]


def index_resources(tables):
    return _build_resource_index(stored(tables))


def index_columns(tables):
    return _build_column_index(stored(tables))


def resource_index_upkeep(tables):
    return _build_resource_index(get_final_resources(tables))


def column_index_upkeep(tables):
    return _build_column_index(get_final_resources(tables))


def search_columns(tables):
    return [
        (
            r.id,
            c.number,
            _get_text_fields(r.value)["name"],
            c.field_name,
            c.name,
            c.description,
            highlight(c.description, "sqft"),
        )
        for r in stored(tables).values()
        for c in columns(r.value)
        if "sqft" in tokens(c.description)
    ]


def search_resources(tables):
    return [
        (
            r.id,
            r.domain,
            *(highlight(text, "water") for text in _get_text_fields(r.value).values()),
            document(r.value).count("water"),
        )
        for r in stored(tables).values()
        if "water" in document(r.value)
    ]


def search_boolean(tables):
    return [
        (
            request["request_id"],
            resource_id,
            sum(map(words.count, set(tokens(request["query_text"])))),
        )
        for resource_id, words in _build_search_documents(tables).items()
        for request in tables["search_requests"]
        if is_match(words, request)
    ]


def search_phrase(tables):
    description_tokens = {
        (r.id, c.number): tokens(c.description)
        for r in stored(tables).values()
        for c in columns(r.value)
    }
    phrases = {
        request["request_id"]: tokens(request["query_text"])
        for request in tables["search_requests"]
    }
    return [
        (request_id, *key, len(starts), starts[0])
        for request_id, phrase in phrases.items()
        for key, words in description_tokens.items()
        if len(phrase) >= 2 and (starts := find_phrase_starts(words, phrase))
    ]


def search_completions(tables):
    doc_freq = Counter(
        term
        for words in _build_search_documents(tables).values()
        for term in set(words)
    )
    ranked_terms = sorted(doc_freq, key=lambda term: (-doc_freq[term], term))
    return [
        (request["request_id"], rank, term, doc_freq[term])
        for request in tables["search_requests"]
        for prefix in tokens(request["query_text"])[-1:]
        for rank, term in enumerate(
            [term for term in ranked_terms if term.startswith(prefix)][:10], 1
        )
    ]


def search_ranked(tables):
    documents = _build_search_documents(tables)
    doc_freq = Counter(term for words in documents.values() for term in set(words))
    mean_length = sum(map(len, documents.values())) / max(len(documents), 1)

    def bm25_term_score(words, term):
        idf = math.log((len(documents) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        tf = words.count(term)
        return (
            (idf if idf > 0 else 1e-6)
            * tf
            * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * len(words) / mean_length))
        )

    rows = []
    for request in tables["search_requests"]:
        query_terms = set(tokens(request["query_text"]))
        matches = {
            resource_id: words
            for resource_id, words in documents.items()
            if query_terms and query_terms <= set(words)
        }
        scores = {
            resource_id: math.fsum(bm25_term_score(words, term) for term in query_terms)
            for resource_id, words in matches.items()
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:10]
        rows += [
            (request["request_id"], rank, resource_id, scores[resource_id])
            for rank, resource_id in enumerate(top_ids, 1)
        ]
    return rows


def catalog_search_page(tables):
    def tokenize_fields(envelope):
        column_texts = (
            text
            for c in columns(envelope)
            for text in (c.field_name, c.name, c.description)
        )
        return [
            tokens(text)
            for text in (*_get_text_fields(envelope).values(), *column_texts)
        ]

    resources = [
        (r.id, member(r.value, "resource.name"), tokenize_fields(r.value))
        for r in stored(tables).values()
    ]
    rows = []
    for request in (
        request
        for request in tables["search_requests"]
        if tokens(request["query_text"])
    ):
        (*exact_terms, prefix), excluded_terms, hits = (
            tokens(request["query_text"]),
            set(tokens(request["excluded_text"])),
            [],
        )
        for resource_id, name, fields in resources:
            words = [word for field in fields for word in field]
            completions = sorted({word for word in words if word.startswith(prefix)})
            if (
                completions
                and set(exact_terms) <= set(words)
                and excluded_terms.isdisjoint(words)
            ):
                n_phrases = sum(
                    len(find_phrase_starts(field, [*exact_terms, term]))
                    for field in fields
                    for term in completions
                )
                hits.append(
                    (
                        resource_id,
                        name,
                        n_phrases,
                        sum(word in exact_terms + completions for word in words),
                        completions,
                    )
                )
        top_hits = sorted(hits, key=lambda hit: (-hit[2], -hit[3], hit[0]))[:10]
        rows += [
            (request["request_id"], rank, *hit, len(hits))
            for rank, hit in enumerate(top_hits, 1)
        ]
    return rows
