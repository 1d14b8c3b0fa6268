"""Micro-batch merge functions for the catalog file and resource change feeds.

Pass them to ``follow`` or ``process_available_batches``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns
from portalyard.functions.times import utc_day_start
from portalyard.jobs.catalog import apply_changes
from portalyard.operators.catalog.changes import CHANGE_ORDER_COLUMNS, IS_DELETE
from portalyard.operators.catalog.crawls import catalog_files, entries, unusable_files
from portalyard.operators.ordering import first_per_key
from portalyard.operators.search.index import RESOURCE_INDEX, index_resources
from portalyard.operators.search.saved import search_boolean
from portalyard.session import run_concurrently
from portalyard.sources.store import Store
from portalyard.streaming.feeds import (
    MergeBatch,
    deduplicate_deliveries,
    merge_into,
    make_sum_combiner,
)

_CHANGE_TYPES = ("insert", "update", "delete")


def _get_latest_versions(sightings: DataFrame) -> DataFrame:
    latest_expr = "min_by(struct(path, pos, domain, name, n_columns), struct(~last_crawl, path, pos)) AS latest"
    aggregated = sightings.groupBy("resource_id").agg(
        *to_columns(latest_expr, "min(first_crawl) AS first", "max(last_crawl) AS last")
    )
    return aggregated.selectExpr(
        "resource_id", "latest.*", "first AS first_crawl", "last AS last_crawl"
    )


def ingest_files(store: Store, crawls: DataFrame) -> None:
    """Upsert each resource's latest entry into ``resources`` and record unusable files in ``quarantine``."""
    catalogs = catalog_files(crawls).drop("mtime")
    resource_entries = entries(
        catalogs, "resource_id", "domain", "name", "n_columns"
    ).filter("resource_id IS NOT NULL")
    resource_versions = resource_entries.selectExpr(
        "*", "crawl_no AS first_crawl", "crawl_no AS last_crawl"
    )
    run_concurrently(
        store.spark,
        partial(
            merge_into,
            store,
            "resources",
            ["resource_id"],
            resource_versions,
            _get_latest_versions,
        ),
        partial(
            store.upsert,
            "quarantine",
            unusable_files(catalogs, "crawl_no", "path"),
            ["crawl_no", "path"],
        ),
    )
    store.commit()


def apply_change_batch(store: Store, changes: DataFrame) -> None:
    """Apply a batch of changes to a catalog created by any job. Reads of stored rows are pruned by the batch's IDs."""
    apply_changes(store, changes, validate=False)


def make_alert_merger(requests: DataFrame) -> MergeBatch:
    """Return a merge function that keeps the earliest matching change per saved search and resource in ``alerts``."""
    key = ["request_id", "resource_id"]
    change_index = replace(RESOURCE_INDEX, key=("resource_id", *CHANGE_ORDER_COLUMNS))

    def merge_batch(store: Store, changes: DataFrame) -> None:
        matches = search_boolean(
            index_resources(changes.filter(f"NOT {IS_DELETE}"), change_index),
            requests,
            change_index.key,
        )
        alerts = matches.select(*key, "change_id", "changed_at")
        merge_into(
            store,
            "alerts",
            key[::-1],
            alerts,
            partial(first_per_key, key=key, order_by=CHANGE_ORDER_COLUMNS),
        )
        store.commit()

    return merge_batch


def count_changes(store: Store, changes: DataFrame) -> None:
    """Update ``daily_counts`` with the number of changes of each type per portal and event-time day (UTC)."""
    new_changes = deduplicate_deliveries(
        store,
        changes.select("change_id", "domain", "change_type", "changed_at"),
        "change_id",
    )
    increments = new_changes.selectExpr(
        "domain",
        f"{utc_day_start('changed_at')} AS day_start",
        "1 AS n_changes",
        *(
            f"int(change_type = '{change_type}') AS n_{change_type}s"
            for change_type in _CHANGE_TYPES
        ),
    )
    merge_into(
        store,
        "daily_counts",
        ["domain", "day_start"],
        increments,
        make_sum_combiner("domain", "day_start"),
    )
    store.commit()
