"""Search a stored :mod:`~portalyard.jobs.catalog`. Matching uses the indexes, so stored text is never re-tokenized."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.operators.catalog.columns import COLUMN_KEY
from portalyard.operators.ordering import preview
from portalyard.operators.search import saved
from portalyard.operators.search.lookup import (
    BOLD_MARKERS,
    search_indexed_columns,
    search_indexed_resources,
)
from portalyard.operators.search.pages import result_pages
from portalyard.sources.store import Store


def search_catalog(
    store: Store,
    words: str,
    limit: int | None = None,
    field: str = "description",
    markers: tuple[str, str] = BOLD_MARKERS,
) -> DataFrame:
    """Return the columns matching all ``words``, with highlighting: all hits, or the first ``limit`` in key order."""
    tables = (store.read(name) for name in ("column_index", "columns", "resources"))
    hits = search_indexed_columns(*tables, words, field, markers)
    return hits if limit is None else preview(hits, limit, COLUMN_KEY)


def search_catalog_resources(
    store: Store,
    words: str,
    limit: int | None = None,
    markers: tuple[str, str] = BOLD_MARKERS,
) -> DataFrame:
    """Like :func:`search_catalog`, but search resource names and descriptions."""
    hits = search_indexed_resources(
        store.read("resource_index"), store.read("resources"), words, markers
    )
    return hits if limit is None else preview(hits, limit, ["resource_id"])


def run_saved_searches(
    store: Store, requests: DataFrame, kind: str = "page", n: int = 10
) -> DataFrame:
    """Run a table of saved searches as a ``page``, ``boolean``, ``phrase``, ``completions`` or ``ranked`` search.

    ``n`` is the page size, or the number of completions or ranked hits.
    """
    read = store.read
    handlers = {
        "page": lambda: result_pages(
            read("resource_index"), read("column_index"), read("resources"), requests, n
        ),
        "boolean": lambda: saved.search_boolean(read("resource_index"), requests),
        "phrase": lambda: saved.search_phrase(read("column_index"), requests),
        "completions": lambda: saved.search_completions(
            read("resource_index"), requests, n
        ),
        "ranked": lambda: saved.search_ranked(
            read("resource_index"), read("resources").count(), requests, n
        ),
    }
    if kind not in handlers:
        raise ValueError(f"kind must be one of {', '.join(handlers)}, not {kind!r}")
    return handlers[kind]()
