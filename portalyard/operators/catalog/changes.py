"""Change data capture for the resource table. Changes may be late or duplicated, so they are ordered by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.operators.catalog.envelopes import with_members
from portalyard.operators.ordering import last_per_key, with_running_totals

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")
IS_DELETE = "(change_type = 'delete')"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each resource."""
    return last_per_key(changes, ["resource_id"], CHANGE_ORDER_COLUMNS)


def newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each resource's latest change, unless the same or a later change has already been ``applied``."""
    order_key = f"struct({', '.join(CHANGE_ORDER_COLUMNS)})"
    applied_keys = applied.selectExpr("resource_id", f"{order_key} AS _applied")
    joined = latest_changes(changes).join(applied_keys, "resource_id", "left")
    return joined.filter(f"_applied IS NULL OR {order_key} > _applied").drop("_applied")


def apply_changes(resources: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest changes into the resource table. Deletes are soft: the row stays, marked ``is_deleted``."""
    columns = resources.columns
    latest = latest_changes(
        changes.selectExpr(
            *columns, *CHANGE_ORDER_COLUMNS, f"{IS_DELETE} AS is_deleted"
        )
    )
    unchanged = resources.join(latest, "resource_id", "anti").selectExpr(
        *columns, "false AS is_deleted"
    )
    return unchanged.unionByName(latest.drop(*CHANGE_ORDER_COLUMNS))


def resource_history(resources: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each resource with its validity period (SCD type 2). The stored row is version 0."""
    snapshot = with_members(resources, "name").selectExpr(
        "resource_id", "domain", "name", "false AS is_delete"
    )
    change_events = with_members(changes, "name").selectExpr(
        "resource_id",
        "domain",
        "name",
        f"{IS_DELETE} AS is_delete",
        *CHANGE_ORDER_COLUMNS,
    )
    # Snapshot rows have a null timestamp, so they sort before their resource's changes.
    events = snapshot.unionByName(change_events.distinct(), allowMissingColumns=True)
    is_new_version = "int(change_id IS NOT NULL AND NOT is_delete)"
    numbered = with_running_totals(
        events,
        CHANGE_ORDER_COLUMNS,
        ["resource_id"],
        step="1",
        earlier_versions=is_new_version,
    )
    end_times = numbered.selectExpr(
        "resource_id", "step - 1 AS step", "changed_at AS valid_to"
    )
    versions = numbered.filter("NOT is_delete").join(
        end_times, ["resource_id", "step"], "left"
    )
    return versions.selectExpr(
        "resource_id",
        f"int(earlier_versions + {is_new_version}) AS version_no",
        "changed_at AS valid_from",
        "valid_to",
        "domain",
        "name",
    )
