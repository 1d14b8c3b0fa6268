"""Plan and run downloads of each listed portal's catalog and of the datasets linked from notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns
from portalyard.operators.catalog.listings import (
    catalog_manifest,
    invalid_responses,
    read_domain_list,
)
from portalyard.operators.datasets.records import discover_datasets
from portalyard.operators.datasets.refresh import build_refresh_plan
from portalyard.operators.documents.notebooks import (
    download_manifest,
    invalid_notebooks,
    linked_resource_ids,
    profile_linked_datasets,
)
from portalyard.sources.files import fetch, from_mirror
from portalyard.sources.store import Store


def write_catalog_manifest(
    responses: DataFrame, service_url: str, out: str, page_size: int | None = None
) -> Store:
    """Write the catalog requests to ``manifest`` and responses without a domain list to ``quarantine``.

    If ``page_size`` is set, requests for large portals are paginated.
    """
    store = Store(responses.sparkSession, out)
    manifest = catalog_manifest(read_domain_list(responses), service_url, page_size)
    store.replace_all(manifest=manifest, quarantine=invalid_responses(responses))
    store.commit()
    return store


def write_download_manifest(notebooks: DataFrame, default_host: str, out: str) -> Store:
    """Write one request per linked dataset to ``manifest`` and unreadable notebooks to ``quarantine``."""
    store = Store(notebooks.sparkSession, out)
    store.replace_all(
        manifest=download_manifest(linked_resource_ids(notebooks), default_host),
        quarantine=invalid_notebooks(notebooks),
    )
    store.commit()
    return store


def write_refresh_manifest(
    records: DataFrame, resources: DataFrame, files: DataFrame, out: str
) -> Store:
    """Write each dataset's freshness to ``plan`` and one request per URL that needs a refresh to ``manifest``."""
    store = Store(records.sparkSession, out)
    plan = store.replace(
        "plan", build_refresh_plan(discover_datasets(records), resources, files)
    )
    target_expr = "regexp_replace(min(path), 'tsv$', 'csv') AS target"
    store.write(
        "manifest",
        plan.filter("url IS NOT NULL")
        .groupBy("url", "resource_id")
        .agg(*to_columns(target_expr)),
    )
    store.commit()
    return store


def download(manifest: DataFrame, folder: str, out: str) -> Store:
    """Download every file in a manifest to ``folder`` and write each request's status to ``downloads``.

    A rerun fetches only missing files, so use a new folder for each new crawl.
    """
    store = Store(manifest.sparkSession, out)
    store.write("downloads", fetch(manifest, folder))
    store.commit()
    return store


def harvest_catalogs(
    responses: DataFrame,
    service_url: str,
    folder: str,
    out: str,
    page_size: int | None = None,
    mirror: str | None = None,
) -> Store:
    """Download each listed portal's catalog into its own subfolder, from the service or from a ``mirror``."""
    manifest = write_catalog_manifest(responses, service_url, out, page_size).read(
        "manifest"
    )
    return download(from_mirror(manifest, mirror) if mirror else manifest, folder, out)


def write_linked_dataset_report(
    notebooks: DataFrame, records: DataFrame, out: str
) -> Store:
    """Write the profile of the linked datasets to ``report`` and the ids not yet downloaded to ``missing``."""
    store = Store(notebooks.sparkSession, out)
    report = store.replace(
        "report", profile_linked_datasets(linked_resource_ids(notebooks), records)
    )
    store.write(
        "missing", report.filter("path IS NULL").select("resource_id", "n_notebooks")
    )
    store.commit()
    return store
