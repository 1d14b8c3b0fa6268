"""Incremental maintenance of a full-text index under inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from portalyard.operators.catalog.changes import (
    CHANGE_ORDER_COLUMNS,
    IS_DELETE,
    newer_changes,
)
from portalyard.operators.joins import read_pruned_by_keys
from portalyard.operators.search.index import (
    TextIndex,
    build_index,
    sort_for_storage,
    index_resources,
)
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize
from portalyard.sources.store import Store, with_sort_column

_APPLIED_CHANGES_SCHEMA = (
    "resource_id string, changed_at timestamp_ltz, change_id bigint"
)


def update_index(
    store: Store, index: TextIndex, rows: DataFrame, outdated: DataFrame
) -> None:
    """Stage an upsert that replaces all postings of the ``outdated`` resource ids with the postings of ``rows``.

    Ids missing from the index are inserted, and ids with no new rows are deleted.
    """
    store.upsert(
        index.name,
        sort_for_storage(build_index(rows, index)),
        ["resource_id"],
        outdated,
    )


def stage_latest_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Return each resource's latest change if it is newer than any already applied, and stage it as applied.

    ``applied_changes`` keeps tombstones for deletes, so a late-arriving older change never restores a deleted resource.
    """
    applied = read_pruned_by_keys(
        store, "applied_changes", changes.select("resource_id"), _APPLIED_CHANGES_SCHEMA
    )
    latest = materialize(newer_changes(changes, applied))
    newly_applied = with_sort_column(
        latest.select("resource_id", *CHANGE_ORDER_COLUMNS), "resource_id"
    )
    store.upsert("applied_changes", newly_applied, ["resource_id"])
    return latest


def write_index(resources: DataFrame, index: TextIndex, output_path: str) -> Store:
    """Build one index from scratch in a dedicated store, for a resource table that is stored elsewhere."""
    store = Store(resources.sparkSession, output_path)
    if "resources" in store:
        raise ValueError(
            f"{store.root} has resources of its own, which the index would not match"
        )
    store.write(index.name, sort_for_storage(index_resources(resources, index)))
    store.forget("applied_changes")
    store.commit()
    return store


def maintain_index(store: Store, index: TextIndex, changes: DataFrame) -> None:
    """Apply a batch of changes to an index from :func:`write_index`. Batches may arrive out of order or be replayed."""
    latest = stage_latest_changes(store, changes)
    update_index(
        store,
        index,
        index.rows_of(
            repartition_small_scan(latest.filter(f"NOT {IS_DELETE}"), "resource_id")
        ),
        latest,
    )
    store.commit()


def split_into_batches(changes: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of changes into at most ``n_batches`` ranges of ``change_id``, in arrival order."""
    min_id, max_id = changes.selectExpr("min(change_id)", "max(change_id)").first()
    if min_id is None:
        return
    range_size = (max_id - min_id) // n_batches + 1
    for start in range(min_id, max_id + 1, range_size):
        yield changes.filter(
            changes.change_id.between(start, min(start + range_size - 1, max_id))
        )
