"""Extract and resolve resource links in the first cell of notebooks, ``(notebook_id, body)``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.json import is_json, parse_json
from portalyard.functions.links import (
    all_links,
    export_url,
    inline_links,
    linked_id,
    url_host,
)
from portalyard.functions.sql import (
    to_columns,
    let,
    literal,
    with_column_evaluated_once,
)
from portalyard.operators.catalog.changes import apply_changes
from portalyard.operators.catalog.envelopes import with_members
from portalyard.operators.datasets.profiling import signature_counts
from portalyard.operators.datasets.records import discover_datasets
from portalyard.operators.joins import join_lookup, join_salted, apply_bloom_filter
from portalyard.sources.scratch import materialize


def _parse_cells(body: str) -> str:
    return f"{parse_json(body, 'struct<cells:array<struct<source:variant>>>')}.cells"


def notebook_cells(notebooks: DataFrame, index: int = 0) -> DataFrame:
    """Return ``(notebook_id, source)`` for each notebook with a cell at ``index``, concatenating lists of lines."""
    lines_expr = "try_variant_get(_source, '$', 'array<string>')"
    text_expr = f"coalesce(array_join({lines_expr}, ''), try_variant_get(_source, '$', 'string'))"
    source_expr = let(
        "_source", f"get({_parse_cells('body')}, {index:d}).source", text_expr
    )
    return (
        with_column_evaluated_once(notebooks, "source", source_expr)
        .select("notebook_id", "source")
        .filter("source IS NOT NULL")
    )


def invalid_notebooks(notebooks: DataFrame) -> DataFrame:
    """Return ``(notebook_id, reason)`` for notebooks whose body is null or invalid JSON."""
    invalid = notebooks.filter(f"NOT {is_json('body')}")
    return invalid.selectExpr(
        "notebook_id", "IF(body IS NULL, 'unreadable', 'bad_json') AS reason"
    )


def markdown_links(notebooks: DataFrame, inline_only: bool = True) -> DataFrame:
    """Return ``(notebook_id, pos, label, url, resource_id)`` per link; ``resource_id`` is null for non-resource URLs.

    If ``inline_only`` is false, reference-style links and autolinks are included too.
    """
    links_expr = (inline_links if inline_only else all_links)("source")
    links = notebook_cells(notebooks).selectExpr(
        "notebook_id", f"posexplode({links_expr}) AS (pos, link)"
    )
    return with_column_evaluated_once(
        links.selectExpr("notebook_id", "pos", "link.*"),
        "resource_id",
        linked_id("url"),
    )


def linked_resource_ids(notebooks: DataFrame, inline_only: bool = True) -> DataFrame:
    """Return the :func:`markdown_links` that point to a resource, adding ``host``. Duplicates are kept."""
    links = markdown_links(notebooks, inline_only)
    return links.filter("resource_id IS NOT NULL").selectExpr(
        "*", f"{url_host('url')} AS host"
    )


def download_manifest(links: DataFrame, default_host: str) -> DataFrame:
    """Build one CSV export request per resource, using its first link's host, or ``default_host`` if it is relative."""
    link_stats = links.groupBy("resource_id").agg(
        *to_columns(
            f"coalesce(min_by(host, struct(notebook_id, pos)), {literal(default_host)}) AS host",
            "count(*) AS n_links",
            "count(DISTINCT notebook_id) AS n_notebooks",
        )
    )
    return link_stats.selectExpr(
        "resource_id",
        "host",
        f"{export_url('host', 'resource_id')} AS url",
        "concat(resource_id, '.csv') AS target",
        "n_links",
        "n_notebooks",
    )


def lookup_resources(links: DataFrame, resources: DataFrame, domain: str) -> DataFrame:
    """Return the name and field names of each resource in ``domain`` that a notebook links to."""
    metadata = with_members(
        resources.filter(f"domain = {literal(domain)}"), "name", "columns_field_name"
    ).selectExpr(
        "resource_id",
        "name",
        "coalesce(columns_field_name, array()) AS columns_field_name",
    )
    distinct_links = links.select("notebook_id", "resource_id").distinct()
    return join_salted(
        distinct_links, metadata, ["resource_id"], spread_by=["notebook_id"]
    ).selectExpr(
        "notebook_id",
        "resource_id",
        "name",
        "columns_field_name",
        "size(columns_field_name) AS n_columns",
    )


def audit_links(
    links: DataFrame, resources: DataFrame, changes: DataFrame
) -> DataFrame:
    """Classify each link as ``ok``, ``deleted``, ``unknown`` or ``other_host`` after applying catalog ``changes``."""
    current_resources = materialize(
        apply_changes(resources.select("resource_id", "domain"), changes)
    )
    status_expr = """CASE
        WHEN is_deleted THEN 'deleted'
        WHEN is_deleted IS NULL THEN 'unknown'
        WHEN host != lower(domain) THEN 'other_host'
        ELSE 'ok'
    END"""
    joined = join_lookup(
        links,
        current_resources,
        ["resource_id"],
        "left",
        spread_by=["notebook_id", "pos"],
    )
    return joined.selectExpr(
        "notebook_id",
        "pos",
        "resource_id",
        "host",
        "IF(is_deleted, NULL, domain) AS domain",
        f"{status_expr} AS status",
    )


def profile_linked_datasets(links: DataFrame, records: DataFrame) -> DataFrame:
    """Profile cell type consistency in each linked resource's datasets. ``path`` is null if none was downloaded."""
    linked_resources = materialize(
        links.groupBy("resource_id").agg(
            *to_columns("count(DISTINCT notebook_id) AS n_notebooks")
        )
    )
    linked_datasets = materialize(
        discover_datasets(records)
        .select("path", "resource_id")
        .join(linked_resources, "resource_id", "semi")
    )
    signature_stats = (
        signature_counts(apply_bloom_filter(records, linked_datasets, "path"))
        .groupBy("path")
        .agg(
            *to_columns(
                "sum(n) AS n_rows",
                "count(signature) AS n_signatures",
                "min_by(signature, struct(-n, signature)) AS top_signature",
                "max(nvl2(signature, n, NULL)) AS top_n",
            )
        )
    )
    profiles = linked_datasets.join(signature_stats, "path", "left")
    return linked_resources.join(
        profiles.fillna(0, ["n_rows", "n_signatures"]), "resource_id", "left"
    ).select(
        "resource_id",
        "path",
        "n_notebooks",
        "n_rows",
        "n_signatures",
        "top_signature",
        "top_n",
    )
