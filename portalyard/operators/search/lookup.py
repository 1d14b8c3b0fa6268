"""Keyword search, either by scanning the texts or through a stored index. A hit must contain all query terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns, literal, literals
from portalyard.functions.text import count_terms, has_terms, highlight, search_terms
from portalyard.operators.catalog.columns import COLUMN_KEY, catalog_columns
from portalyard.operators.catalog.envelopes import with_members
from portalyard.operators.search.index import COLUMN_INDEX

BOLD_MARKERS = ("<b>", "</b>")

_NAME_AND_DESCRIPTION = "concat_ws(' ', name, description)"


def match(
    postings: DataFrame, key: Sequence[str], query: str, field: str | None = None
) -> DataFrame:
    """Return the keys of the rows that contain all query terms in ``field``, or across all fields if none is given.

    The term filter is pushed down to the scan.
    """
    terms = search_terms(query)
    matches = postings.filter(f"term IN ({literals(terms) or 'NULL'})")
    if field:
        matches = matches.filter(f"field = {literal(field)}")
    if len(terms) == 1:
        return matches.select(*key).distinct()
    term_counts = matches.groupBy(*key).agg(
        *to_columns("count(DISTINCT term) AS n_terms")
    )
    return term_counts.filter(f"n_terms = {len(terms)}").select(*key)


def _validate_column_field(field: str) -> str:
    if field not in COLUMN_INDEX.fields:
        raise ValueError(
            f"field must be one of {', '.join(COLUMN_INDEX.fields)}, not {field!r}"
        )
    return field


def _column_hits(
    columns: DataFrame, query: str, field: str, markers: tuple[str, str]
) -> DataFrame:
    highlighted = highlight(
        _validate_column_field(field), search_terms(query), *markers
    )
    return columns.selectExpr(
        *COLUMN_KEY,
        "resource_name",
        "field_name",
        "name AS column_name",
        "description",
        f"{highlighted} AS highlighted",
    )


def search_columns(
    resources: DataFrame,
    query: str,
    field: str = "description",
    markers: tuple[str, str] = BOLD_MARKERS,
) -> DataFrame:
    """Find and highlight the catalog columns whose ``field`` matches the query, in one scan with no index or shuffle."""
    hits = catalog_columns(resources, "resource_name").filter(
        has_terms(_validate_column_field(field), search_terms(query))
    )
    return _column_hits(hits, query, field, markers)


def search_indexed_columns(
    postings: DataFrame,
    columns: DataFrame,
    resources: DataFrame,
    query: str,
    field: str = "description",
    markers: tuple[str, str] = BOLD_MARKERS,
) -> DataFrame:
    """Like :func:`search_columns`, but using loaded tables: the column index, columns and ``(resource_id, name)``."""
    hits = columns.join(
        match(postings, COLUMN_KEY, query, field), list(COLUMN_KEY), "semi"
    )
    with_names = hits.join(
        resources.selectExpr("resource_id", "name AS resource_name"), "resource_id"
    )
    return _column_hits(with_names, query, field, markers)


def _resource_hits(
    resources: DataFrame, query: str, markers: tuple[str, str]
) -> DataFrame:
    terms = search_terms(query)
    return resources.selectExpr(
        "resource_id",
        "domain",
        f"{highlight('name', terms, *markers)} AS highlighted_name",
        f"{highlight('description', terms, *markers)} AS highlighted_description",
        f"{count_terms(_NAME_AND_DESCRIPTION, terms)} AS n_matches",
    )


def search_resources(
    resources: DataFrame, query: str, markers: tuple[str, str] = BOLD_MARKERS
) -> DataFrame:
    """Find the resources whose name and description together contain all query terms, and highlight both fields."""
    hits = with_members(resources, "name", "description").filter(
        has_terms(_NAME_AND_DESCRIPTION, search_terms(query))
    )
    return _resource_hits(hits, query, markers)


def search_indexed_resources(
    postings: DataFrame,
    resources: DataFrame,
    query: str,
    markers: tuple[str, str] = BOLD_MARKERS,
) -> DataFrame:
    """Like :func:`search_resources`, but using the resource index and ``(resource_id, domain, name, description)``."""
    return _resource_hits(
        resources.join(match(postings, ["resource_id"], query), "resource_id", "semi"),
        query,
        markers,
    )
