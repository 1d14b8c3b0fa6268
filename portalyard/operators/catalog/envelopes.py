"""Envelopes: the JSON documents in which a portal describes one resource.

Operators ask for members by name and get them as plain columns. The JSON is parsed once, against a schema that
holds only those members.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from portalyard.functions.json import parse_json
from portalyard.functions.sql import (
    identifier,
    length_of,
    let,
    with_column_evaluated_once,
)

COLUMN_ARRAYS = (
    "columns_name",
    "columns_field_name",
    "columns_datatype",
    "columns_description",
)
VIEW_COUNTERS = ("page_views_last_week", "page_views_last_month", "page_views_total")
TIMESTAMP_FIELDS = (
    "updated_at",
    "created_at",
    "metadata_updated_at",
    "data_updated_at",
)
DETAIL_FIELDS = (
    "name",
    "id",
    "description",
    "attribution",
    "attribution_link",
    "type",
    "lens_view_type",
    "lens_display_type",
    "blob_mime_type",
)

# The declared schema of an envelope: column name -> JSON path and type.
_MEMBERS = {
    "resource_id": ("resource.id", "string"),
    "resource_name": ("resource.name", "string"),
    "domain": ("metadata.domain", "string"),
    "permalink": ("permalink", "string"),
    "link": ("link", "string"),
    "categories": ("classification.categories", "array<string>"),
    "domain_tags": ("classification.domain_tags", "array<string>"),
    "updated_at": ("resource.updatedAt", "string"),
    "created_at": ("resource.createdAt", "string"),
    "metadata_updated_at": ("resource.metadata_updated_at", "string"),
    "data_updated_at": ("resource.data_updated_at", "string"),
    "publication_date": ("resource.publication_date", "string"),
    **{name: (f"resource.{name}", "string") for name in DETAIL_FIELDS},
    **{name: (f"resource.page_views.{name}", "bigint") for name in VIEW_COUNTERS},
    **{name: (f"resource.{name}", "array<string>") for name in COLUMN_ARRAYS},
}

# Columns worked out from the parsed envelope: column name -> the member it needs and its expression.
_DERIVED_MEMBERS = {
    "has_resource": ("id", "_parsed.resource IS NOT NULL"),
    "has_page_views": ("page_views_total", "_parsed.resource.page_views IS NOT NULL"),
    "n_columns": ("columns_name", length_of("_parsed.resource.columns_name")),
}


def envelope_type(members: Iterable[str]) -> str:
    """The narrowest struct type that holds ``members``."""
    tree: dict = {}
    for member in members:
        path, value_type = _MEMBERS[
            _DERIVED_MEMBERS[member][0] if member in _DERIVED_MEMBERS else member
        ]
        *parents, leaf = path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value_type

    def spelled(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        return f"struct<{','.join(f'{identifier(name)}:{spelled(child)}' for name, child in node.items())}>"

    return spelled(tree)


def member_columns(members: Iterable[str]) -> list[str]:
    """The expression of each member in a ``_parsed`` column of :func:`envelope_type`, under the member's name."""
    values = {
        name: (
            _DERIVED_MEMBERS[name][1]
            if name in _DERIVED_MEMBERS
            else f"_parsed.{_MEMBERS[name][0]}"
        )
        for name in members
    }
    return [f"{value} AS {name}" for name, value in values.items()]


def parsed_envelope(members: Iterable[str]) -> str:
    """The ``envelope`` column read as :func:`envelope_type`."""
    return parse_json("envelope", envelope_type(members))


def unpack_members(rows: DataFrame, members: Iterable[str]) -> DataFrame:
    """Replace the ``_parsed`` column by one column per member."""
    return rows.selectExpr("*", *member_columns(members)).drop("_parsed")


def with_members(rows: DataFrame, *members: str) -> DataFrame:
    """Add members of the ``envelope`` column. A missing member is null, as is every member of invalid JSON."""
    return unpack_members(
        with_column_evaluated_once(rows, "_parsed", parsed_envelope(members)), members
    )


def with_checksums(rows: DataFrame) -> DataFrame:
    """Add ``stable_checksum``, of the envelope without its page views, and ``views_json``, those page views.

    Both are taken from the parsed document, whose members are sorted, so member order, spacing and escapes do not
    matter. View counters change between any two crawls; a plain checksum would report every resource as changed.
    """

    def as_object(variant: str) -> str:
        return f"try_variant_get({variant}, '$', 'map<string,variant>')"

    def json_without(members: str, name: str) -> str:
        return f"to_json(map_filter({members}, (_name, _value) -> _name != '{name}'))"

    stable = f"concat({json_without('_top', 'resource')}, {json_without('_resource', 'page_views')})"
    both = f"""named_struct(
        'stable_checksum', sha2(coalesce({stable}, to_json(_top), envelope, 'null'), 256),
        'views_json', to_json(_resource['page_views']))"""
    computed = let(
        "_top",
        as_object("try_parse_json(envelope)"),
        let("_resource", as_object("_top['resource']"), both),
    )
    return rows.selectExpr("*", f"inline(array({computed}))")
