"""Load catalog files into validated ``domains``, ``resources`` and ``columns`` tables.

Rejected records go to ``quarantine``, whose rows reference the raw files, which are also stored. In strict mode,
a rejected entry or column fails the load instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from portalyard.jobs.catalog import (
    ALL_INDEXES,
    COLUMN_REJECT_REASON,
    CONSTRAINTS,
    open_catalog,
    publish,
    raise_on_rejects,
    build_quarantine_rows,
    write_resources,
)
from portalyard.jobs.ingest import Crawl, stage_blobs
from portalyard.jobs.search import search_catalog
from portalyard.operators.catalog.columns import (
    COLUMN_FIELDS,
    COLUMN_KEY,
    shred_columns_zip,
)
from portalyard.operators.catalog.crawls import (
    catalog_files,
    first_entries,
    read_entries,
    rejected_entries,
    rejected_files,
)
from portalyard.operators.catalog.envelopes import COLUMN_ARRAYS, with_members
from portalyard.operators.catalog.listings import domain_payloads
from portalyard.operators.catalog.resources import shred_envelopes
from portalyard.operators.constraints import enforce_constraints
from portalyard.operators.joins import join_lookup
from portalyard.operators.search.index import COLUMN_INDEX, TextIndex
from portalyard.sources.namespace import attach_store
from portalyard.sources.scratch import materialize
from portalyard.sources.store import Store


def load_catalog(
    crawl: Crawl,
    out: str,
    namespace: str | None = None,
    strict: bool = False,
    indexes: Sequence[TextIndex] = ALL_INDEXES,
) -> Store:
    """Store a crawl's catalog files and incrementally update the :mod:`~portalyard.jobs.catalog` at ``out``.

    Entries are deduplicated by id across all stored files, keeping the first by path and position. Only changed files
    are parsed, once each, and only the resources they contain or previously contained are written. If ``namespace``
    is given, the tables and their flattened views are registered there and stay current after other jobs' writes.
    """
    store = stage_load(open_catalog(crawl.listing.sparkSession, out, indexes), crawl)
    if strict:
        raise_on_rejects(store)
    if namespace:
        store.properties["catalog"]["namespace"] = namespace
    return publish(store)


def stage_load(store: Store, crawl: Crawl) -> Store:
    """Stage the writes of :func:`load_catalog` without publishing them."""
    updated_files = stage_blobs(store, crawl)
    stale_entries = (
        store.read("entries").join(updated_files, "path", "semi")
        if "entries" in store
        else None
    )
    candidates = store.upsert(
        "entries", read_entries(updated_files), ["path"], replacing=updated_files
    )
    deleted_ids = None
    if stale_entries is not None:
        affected_ids = materialize(
            candidates.union(stale_entries).select("resource_id").dropna().distinct()
        )
        candidates = store.read("entries").join(affected_ids, "resource_id", "semi")
        deleted_ids = affected_ids.join(store.read("entries"), "resource_id", "anti")

    unread_files = (
        catalog_files(crawl.listing)
        .select("path", "mtime")
        .join(store.read("blobs"), "path", "anti")
    )
    unread_reasons = unread_files.distinct().selectExpr(
        "path", "IF(mtime > 0, 'unreadable', 'no_mtime') AS reason"
    )
    entries = store.read("entries")
    rejected = build_quarantine_rows(
        file=rejected_files(entries).union(unread_reasons),
        entry=rejected_entries(entries),
    )
    write_resources(store, first_entries(candidates), "load", deleted_ids, rejected)
    return store


def load_and_search(crawl: Crawl, out: str, words: str, limit: int) -> DataFrame:
    """Load a crawl, then query the stored tables for the first ``limit`` columns whose description has ``words``."""
    return search_catalog(
        load_catalog(crawl, out, indexes=[COLUMN_INDEX]), words, limit
    )


def load_listed_catalogs(
    listings: DataFrame,
    files: DataFrame,
    out: str,
    namespace: str | None = None,
    strict: bool = False,
) -> Store:
    """Write a snapshot of only the listed portals, with each portal's raw payload and each resource's full envelope.

    Entries that reference a portal that is not loaded are rejected. A column must be present in all four column arrays.
    """
    store = Store(files.sparkSession, out)
    domains = store.replace(
        "domains",
        domain_payloads(listings, files).withColumnRenamed("content", "payload"),
    )
    entries = materialize(
        read_entries(domains.selectExpr("path", "payload AS content"))
    )
    loaded_domains = domains.selectExpr("domain", "true AS is_loaded")
    joined = join_lookup(
        entries, loaded_domains, ["domain"], "left", spread_by=["path", "pos"]
    )
    is_orphan = "(resource_id IS NOT NULL AND domain IS NOT NULL AND is_loaded IS NULL)"
    candidates = joined.filter(f"NOT {is_orphan}")
    orphans = joined.filter(is_orphan)
    resources = store.replace(
        "resources",
        shred_envelopes(first_entries(candidates.drop("is_loaded", "status"))),
    )

    column_arrays = with_members(
        resources.select("resource_id", "path", "pos", "envelope"), *COLUMN_ARRAYS
    )
    columns = shred_columns_zip(column_arrays).selectExpr(
        "*", f"{COLUMN_REJECT_REASON} AS reason"
    )
    rejected = rejected_entries(candidates).union(
        orphans.selectExpr("path", "pos", "resource_id", "'unknown_domain'")
    )
    store.replace_all(
        columns=columns.filter("reason IS NULL").select(*COLUMN_KEY, *COLUMN_FIELDS),
        quarantine=build_quarantine_rows(
            file=rejected_files(entries),
            entry=rejected,
            column=columns.filter("reason IS NOT NULL"),
        ),
    )
    if strict:
        raise_on_rejects(store)
    constraints = CONSTRAINTS | {
        "resources": replace(CONSTRAINTS["resources"], required=["envelope"])
    }
    enforce_constraints({name: store.read(name) for name in constraints}, constraints)
    store.commit()
    if namespace:
        attach_store(store, namespace)
    return store
