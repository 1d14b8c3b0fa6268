"""Identify downloaded datasets that the portals have updated since the catalog was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.links import export_url
from portalyard.functions.times import parse_iso_timestamp
from portalyard.operators.catalog.crawls import catalog_files, entries, first_entries
from portalyard.operators.catalog.envelopes import with_members
from portalyard.operators.datasets.records import ERROR_BODY_HEADER
from portalyard.operators.joins import join_salted
from portalyard.sources.scratch import materialize


def build_refresh_plan(
    datasets: DataFrame, resources: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each dataset's refresh ``status``, export ``url``, and stored and crawled update timestamps.

    Timestamps come from the stored ``resources`` and the crawl's ``files``. A dataset is ``unlisted`` if it is missing
    from the crawl, ``broken`` if the download is an error response body, ``unknown`` if either timestamp is null,
    ``stale`` if the crawled timestamp is later, and otherwise ``current``. Only broken and stale datasets get a URL.
    """
    updated_at = parse_iso_timestamp("data_updated_at")
    stored = with_members(resources, "data_updated_at").selectExpr(
        "resource_id", f"{updated_at} AS stored_updated_at"
    )
    crawl_entries = entries(
        catalog_files(files).select("path", "content"),
        "resource_id",
        "domain",
        "data_updated_at",
    )
    crawled = first_entries(crawl_entries).selectExpr(
        "resource_id", "domain", "pos", f"{updated_at} AS crawled_updated_at"
    )
    downloads = materialize(
        datasets.selectExpr(
            "path",
            "portal",
            "resource_id",
            f"names[0] <=> {ERROR_BODY_HEADER} AS is_error_body",
        )
    )
    timestamps = stored.join(crawled, "resource_id", "full")
    status = """CASE
        WHEN pos IS NULL THEN 'unlisted'
        WHEN is_error_body THEN 'broken'
        WHEN stored_updated_at IS NULL OR crawled_updated_at IS NULL THEN 'unknown'
        WHEN crawled_updated_at > stored_updated_at THEN 'stale'
        ELSE 'current'
    END AS status"""
    with_status = join_salted(
        downloads, timestamps, ["resource_id"], "left", spread_by=["path"]
    ).selectExpr("*", status)
    url = f"IF(status IN ('broken', 'stale'), {export_url('coalesce(domain, portal)', 'resource_id')}, NULL) AS url"
    return with_status.selectExpr(
        "path", "resource_id", "stored_updated_at", "crawled_updated_at", "status", url
    )
