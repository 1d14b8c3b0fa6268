"""Parse the portal list and build the catalog download manifest from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.json import is_json, extract_results, results
from portalyard.functions.paths import file_name
from portalyard.functions.sql import literal
from portalyard.operators.ordering import first_per_key, last_per_key


def read_domain_list(responses: DataFrame) -> DataFrame:
    """Parse ``(list_id, body)`` portal list responses into one ``(list_id, pos, domain, count)`` row per listing."""
    listings_expr = results("body", "struct<domain:string,count:bigint>")
    return responses.selectExpr(
        "list_id", f"posexplode({listings_expr}) AS (pos, listing)"
    ).selectExpr("list_id", "pos", "listing.*")


def invalid_responses(responses: DataFrame) -> DataFrame:
    """Return ``(list_id, body, reason)`` for each response without a parsable ``results`` array."""
    reason_expr = f"CASE WHEN body IS NULL THEN 'unreadable' WHEN {is_json('body')} THEN 'no_results' ELSE 'bad_json' END"
    return responses.filter(f"{extract_results('body')} IS NULL").selectExpr(
        "list_id", "body", f"{reason_expr} AS reason"
    )


def nonempty_domains(listings: DataFrame) -> DataFrame:
    """Filter to listings that have a domain and at least one resource."""
    return listings.filter("count > 0 AND domain IS NOT NULL")


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each domain."""
    return last_per_key(
        listings.filter("domain IS NOT NULL"), ["domain"], ["list_id", "pos"]
    )


def catalog_manifest(
    listings: DataFrame, service_url: str, page_size: int | None = None
) -> DataFrame:
    """Return ``(domain, resource_count, url, target)`` for each request needed to download the non-empty catalogs.

    By default there is one request per portal. Set ``page_size`` to paginate large portals into files small enough to
    parse in parallel; pages after the first are saved as ``<domain>.<offset>.json``.
    """
    page_size_expr = "count" if page_size is None else f"{page_size:d}L"
    portals = latest_listings(nonempty_domains(listings).filter("domain != ''"))
    pages = portals.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {page_size_expr})) AS first"
    )
    query_parts = "'?domains=', domain, '&offset=', string(first), '&limit=', string(resource_count)"
    return pages.selectExpr(
        "domain", "first", f"least({page_size_expr}, count - first) AS resource_count"
    ).selectExpr(
        "domain",
        "resource_count",
        f"concat({literal(service_url)}, {query_parts}) AS url",
        "concat_ws('.', concat(domain, '/', domain), string(nullif(first, 0)), 'json') AS target",
    )


def domain_payloads(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``(domain, path, mtime, content)`` for each non-empty portal's latest readable ``<domain>.json``.

    Files are matched by name, regardless of directory.
    """
    expected_files = (
        nonempty_domains(listings)
        .selectExpr("domain", "concat(domain, '.json') AS file_name")
        .distinct()
    )
    readable_files = files.filter(
        "content IS NOT NULL AND endswith(path, '.json')"
    ).selectExpr(f"{file_name('path')} AS file_name", "path", "mtime", "content")
    latest_files = first_per_key(readable_files, ["file_name"], ["~mtime", "path"])
    return latest_files.join(expected_files, "file_name").select(
        "domain", "path", "mtime", "content"
    )
