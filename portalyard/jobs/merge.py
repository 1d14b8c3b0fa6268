"""Merge crawls into a catalog, rewriting only the resources whose content changed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from portalyard.jobs.catalog import (
    attach_catalog,
    open_catalog,
    publish,
    build_quarantine_rows,
    write_resources,
)
from portalyard.jobs.ingest import Crawl
from portalyard.jobs.load import stage_load
from portalyard.operators.catalog.crawls import (
    catalog_files,
    crawl_numbers,
    files_for_crawls,
    first_entries,
    read_entries,
    rejected_entries,
    rejected_files,
)
from portalyard.operators.catalog.envelopes import with_checksums
from portalyard.operators.joins import apply_bloom_filter
from portalyard.session import run_concurrently
from portalyard.sources.scratch import materialize
from portalyard.sources.store import Store


def parse_crawl(files: DataFrame) -> DataFrame:
    """Parse a crawl's entries and add ``stable_checksum``. This is the expensive merge step and needs no catalog."""
    return materialize(
        with_checksums(read_entries(catalog_files(files))).drop("views_json")
    )


def merge_crawl(
    store: Store,
    files: DataFrame,
    keep_domains: bool = False,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Upsert one crawl's resources without deleting any, and return the resource table with each row's ``action``.

    The action is ``inserted``, ``updated``, ``unchanged`` if at most the page views differ, or ``kept`` if the resource
    is absent from the crawl. With ``keep_domains``, a domain is retained even if all its resources have moved to other
    domains. If :func:`parse_crawl` has already been run on the files, pass its result as ``parsed``.
    """
    entries = parse_crawl(files) if parsed is None else parsed
    stored_checksums = store.read("resources").selectExpr(
        "resource_id", "stable_checksum AS stored_checksum"
    )
    action_expr = """CASE
        WHEN stored_checksum IS NULL THEN 'inserted'
        WHEN stored_checksum = stable_checksum THEN 'unchanged'
        ELSE 'updated'
    END AS action"""
    # Detect changes by checksum, so that only the envelopes of changed resources are shuffled again.
    incoming = first_entries(
        entries.select("resource_id", "path", "pos", "stable_checksum")
    )
    actions = materialize(
        incoming.join(stored_checksums, "resource_id", "left").selectExpr(
            "resource_id", action_expr
        )
    )
    changed = actions.filter("action != 'unchanged'")
    candidates = apply_bloom_filter(
        entries.select("resource_id", "domain", "path", "pos", "envelope"),
        changed,
        "resource_id",
    )
    upserts = first_entries(candidates).join(changed, "resource_id", "semi")
    rejected = build_quarantine_rows(
        file=rejected_files(entries), entry=rejected_entries(entries)
    )
    write_resources(store, upserts, "merge", None, rejected, keep_domains)
    return (
        publish(store)
        .read("resources")
        .join(actions, "resource_id", "left")
        .fillna("kept", ["action"])
    )


def merge_crawls(crawls: DataFrame, out: str) -> Store:
    """Load the first crawl in a table of numbered crawls, then merge the rest in order, one commit each.

    Each crawl is parsed while the previous one is written and validated, since that step alone often leaves cores idle.
    A restart resumes after the last committed crawl.
    """
    store = open_catalog(crawls.sparkSession, out)
    if "resources" in store:
        attach_catalog(store)
    last_merged = store.properties.get("last_merged_crawl")
    pending = [
        crawl_no
        for crawl_no in crawl_numbers(crawls)
        if last_merged is None or crawl_no > last_merged
    ]
    parsed = None
    for crawl_no, next_crawl_no in zip(pending, [*pending[1:], None]):
        store.properties["last_merged_crawl"] = crawl_no
        write = partial(
            _load_or_merge, store, files_for_crawls(crawls, crawl_no), parsed
        )
        if next_crawl_no is None:
            write()
        else:
            _, parsed = run_concurrently(
                store.spark,
                write,
                partial(parse_crawl, files_for_crawls(crawls, next_crawl_no)),
            )
    return (
        store
        if "resources" in store
        else publish(stage_load(store, Crawl.of_table(crawls)))
    )


def _load_or_merge(store: Store, files: DataFrame, parsed: DataFrame | None) -> None:
    if "resources" in store:
        merge_crawl(store, files, parsed=parsed)
    else:
        publish(stage_load(store, Crawl.of_table(files)))
