"""Inverted indexes stored as regular tables of postings: ``(key..., field, term, positions)``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from portalyard.functions.sql import identifier, let, literal
from portalyard.functions.text import tokens
from portalyard.operators.catalog.columns import COLUMN_KEY, catalog_columns
from portalyard.operators.catalog.envelopes import with_members
from portalyard.sources.store import with_sort_column


@dataclass(frozen=True)
class TextIndex:
    """Definition of a text index. ``rows_of`` transforms a resource table into the rows that contain the ``fields``."""

    name: str
    key: tuple[str, ...]
    fields: tuple[str, ...]
    rows_of: Callable[[DataFrame], DataFrame]


def _resource_texts(resources: DataFrame) -> DataFrame:
    return with_members(resources, "name", "description").drop("envelope")


RESOURCE_INDEX = TextIndex(
    "resource_index", ("resource_id",), ("name", "description"), _resource_texts
)
COLUMN_INDEX = TextIndex(
    "column_index", COLUMN_KEY, ("field_name", "name", "description"), catalog_columns
)


def build_index(documents: DataFrame, index: TextIndex) -> DataFrame:
    """Build one posting per row, field and distinct token, with the token's 0-based positions.

    All occurrences of a term in a text are in the same row, so they are grouped within that row by sorting the tokens
    and splitting them into runs of equal terms. Building an index therefore requires no shuffle.
    """
    stack_args = ", ".join(
        f"{literal(field)}, {identifier(field)}" for field in index.fields
    )
    texts = documents.selectExpr(
        *index.key, f"stack({len(index.fields)}, {stack_args}) AS (field, text)"
    )
    sorted_tokens = "sort_array(transform(_tokens, (_term, _at) -> named_struct('term', _term, 'at', _at)))"
    run_starts = "filter(sequence(0, size(_sorted) - 1), _i -> _i = 0 OR _sorted[_i].term != _sorted[_i - 1].term)"
    runs = """transform(_starts, (_start, _run) -> named_struct(
        'term', _sorted[_start].term,
        'positions', transform(
            slice(_sorted, _start + 1, coalesce(get(_starts, _run + 1), size(_sorted)) - _start), _use -> _use.at)))"""
    singleton_postings = "transform(_tokens, (_term, _at) -> named_struct('term', _term, 'positions', array(_at)))"
    grouped_postings = let("_sorted", sorted_tokens, let("_starts", run_starts, runs))
    postings = let(
        "_tokens",
        tokens("text"),
        f"IF(size(array_distinct(_tokens)) = size(_tokens), {singleton_postings}, {grouped_postings})",
    )
    return texts.selectExpr(*index.key, "field", f"inline({postings})")


def index_resources(
    resources: DataFrame, index: TextIndex = RESOURCE_INDEX
) -> DataFrame:
    """Build the postings for a resource table. By default, indexes the resource names and descriptions."""
    return build_index(index.rows_of(resources), index)


def sort_for_storage(postings: DataFrame) -> DataFrame:
    """Sort postings by term within each partition.

    Searches can then skip most of each file using its statistics, while frequent terms stay spread across all files.
    """
    return with_sort_column(postings, "term")
