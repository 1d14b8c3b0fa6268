"""The shared catalog, written by loads, merges and the change feed, and read by searches.

Every write goes through :func:`write_resources`, which incrementally derives columns and index entries for the given
resources only. Regardless of which job wrote last, these tables match a full rebuild from the same resources:

``resources``   resource_id, domain, envelope, written_by, change_id, path, pos, name, description, permalink and
                stable_checksum. ``written_by`` is ``load``, ``merge`` or ``change``; the next three record lineage.
``domains``     domain, n_resources
``columns``     resource_id, field_number, field_name, data_type, name, description
``quarantine``  relation, path, pos, resource_id, field_number, reason: files and entries rejected from the latest
                crawl, and columns of stored resources that are missing a required value
indexes         ``resource_index`` and ``column_index``, if enabled when the catalog was created
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from portalyard.functions.sql import to_columns
from portalyard.jobs.upkeep import stage_latest_changes, update_index
from portalyard.operators.catalog.changes import IS_DELETE
from portalyard.operators.catalog.columns import (
    COLUMN_FIELDS,
    COLUMN_KEY,
    REQUIRED_COLUMN_FIELDS,
    shred_columns,
)
from portalyard.operators.catalog.envelopes import (
    COLUMN_ARRAYS,
    with_checksums,
    with_members,
)
from portalyard.operators.catalog.resources import FLAT_VIEWS
from portalyard.operators.constraints import (
    ConstraintError,
    Constraints,
    enforce_constraints,
)
from portalyard.operators.joins import read_pruned_by_keys
from portalyard.operators.search.index import COLUMN_INDEX, RESOURCE_INDEX, TextIndex
from portalyard.session import run_concurrently
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.namespace import attach_store, qualified_table_name
from portalyard.sources.scratch import materialize
from portalyard.sources.store import Store, with_sort_column

ALL_INDEXES = (RESOURCE_INDEX, COLUMN_INDEX)

CONSTRAINTS = {
    "domains": Constraints(["domain"]),
    "resources": Constraints(
        ["resource_id"], ["written_by", "stable_checksum"], {"domains": ["domain"]}
    ),
    "columns": Constraints(
        COLUMN_KEY, REQUIRED_COLUMN_FIELDS, {"resources": ["resource_id"]}
    ),
}

_COLUMN_REJECT_CASES = (
    f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in REQUIRED_COLUMN_FIELDS
)
COLUMN_REJECT_REASON = f"CASE {' '.join(_COLUMN_REJECT_CASES)} END"

_LINEAGE_COLUMN_TYPES = {"change_id": "bigint", "path": "string", "pos": "int"}
_QUARANTINE_COLUMN_TYPES = {
    "path": "string",
    "pos": "int",
    "resource_id": "string",
    "field_number": "int",
    "reason": "string",
}
_PUBLIC_TABLES = (
    "domains",
    "resources",
    "columns",
    "quarantine",
    *(index.name for index in ALL_INDEXES),
)


def _columns_or_nulls(rows: DataFrame, column_types: dict[str, str]) -> list[str]:
    return [
        name if name in rows.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    ]


def build_quarantine_rows(**rejects_by_relation: DataFrame) -> DataFrame:
    """Union each relation's rejected rows into the quarantine schema. Inputs have a ``reason`` and any location columns."""
    quarantine_dfs = (
        rows.selectExpr(
            f"'{relation}' AS relation",
            *_columns_or_nulls(rows, _QUARANTINE_COLUMN_TYPES),
        )
        for relation, rows in rejects_by_relation.items()
    )
    return reduce(DataFrame.union, quarantine_dfs)


def open_catalog(
    spark: SparkSession,
    out: str,
    indexes: Sequence[TextIndex] = ALL_INDEXES,
    complete_columns: bool = True,
) -> Store:
    """The catalog at ``out``. A new one gets these ``indexes``, and with ``complete_columns`` rejects other columns.

    An existing catalog keeps the choices that it was made with. A store whose ``resources`` some other job wrote is
    refused.
    """
    store = Store(spark, out)
    if "catalog" not in store.properties:
        if "resources" in store:
            raise ValueError(
                f"{store.root} has a table of resources, but is no catalog that can be written to"
            )
        store.properties["catalog"] = {
            "indexes": [index.name for index in indexes],
            "complete_columns": complete_columns,
        }
    return store


def store_catalog(
    resources: DataFrame, out: str, indexes: Sequence[TextIndex] = ALL_INDEXES
) -> Store:
    """Create a catalog from a resource table, keeping incomplete columns, unless one already exists at ``out``."""
    store = open_catalog(resources.sparkSession, out, indexes, complete_columns=False)
    if "resources" not in store:
        write_resources(store, repartition_small_scan(resources, "resource_id"), "load")
        publish(store)
    return store


def write_resources(
    store: Store,
    resources: DataFrame,
    written_by: str,
    deleted: DataFrame | None = None,
    rejected: DataFrame | None = None,
    keep_domains: bool = False,
) -> None:
    """Stage an upsert of ``resources`` by id and the removal of the ``deleted`` ids across all catalog tables.

    ``rejected`` holds a crawl's rows from :func:`build_quarantine_rows`, which replace those of the previous crawl.
    A domain is removed along with its last resource unless ``keep_domains`` is set.
    """
    settings = store.properties["catalog"]
    incoming = resources.selectExpr(
        "resource_id",
        "domain",
        "envelope",
        f"'{written_by}' AS written_by",
        *_columns_or_nulls(resources, _LINEAGE_COLUMN_TYPES),
    )
    enriched = with_checksums(
        with_members(incoming, "name", "description", "permalink", *COLUMN_ARRAYS)
    )
    parsed = materialize(enriched.drop("views_json"))
    affected_ids = parsed.select("resource_id")
    if deleted is not None:
        affected_ids = affected_ids.union(deleted.select("resource_id"))

    reject_reason = (
        COLUMN_REJECT_REASON if settings["complete_columns"] else "string(NULL)"
    )
    all_columns = shred_columns(
        parsed.select("resource_id", "path", "pos", *COLUMN_ARRAYS)
    ).selectExpr("*", f"{reject_reason} AS reason")
    valid_columns = all_columns.filter("reason IS NULL").select(
        *COLUMN_KEY, *COLUMN_FIELDS
    )
    index_sources = {RESOURCE_INDEX: parsed, COLUMN_INDEX: valid_columns}
    enabled_indexes = [
        index for index in index_sources if index.name in settings["indexes"]
    ]
    resource_rows = with_sort_column(parsed.drop(*COLUMN_ARRAYS), "resource_id")
    domains = _recount_domains(store, parsed, affected_ids)
    run_concurrently(
        store.spark,
        partial(
            store.upsert, "resources", resource_rows, ["resource_id"], affected_ids
        ),
        partial(
            store.upsert,
            "domains",
            domains.filter(f"n_resources > 0 OR {keep_domains}"),
            ["domain"],
            domains,
        ),
        partial(store.upsert, "columns", valid_columns, ["resource_id"], affected_ids),
        partial(
            _update_quarantine,
            store,
            all_columns.filter("reason IS NOT NULL"),
            affected_ids,
            rejected,
        ),
        *(
            partial(update_index, store, index, index_sources[index], affected_ids)
            for index in enabled_indexes
        ),
    )


def _recount_domains(
    store: Store, upserted: DataFrame, touched: DataFrame
) -> DataFrame:
    """Return the updated ``n_resources`` for each domain that gains or loses a resource."""
    counts = upserted.selectExpr("domain", "1L AS n_resources")
    if "resources" in store:
        existing = read_pruned_by_keys(store, "resources", touched).join(
            touched, "resource_id", "semi"
        )
        counts = materialize(counts.union(existing.selectExpr("domain", "-1L")))
        counts = counts.union(
            store.read("domains").join(counts.select("domain").distinct(), "domain")
        )
    return (
        counts.dropna()
        .groupBy("domain")
        .agg(*to_columns("sum(n_resources) AS n_resources"))
    )


def _update_quarantine(
    store: Store, columns: DataFrame, touched: DataFrame, of_crawl: DataFrame | None
) -> None:
    key = ["relation", "resource_id"]
    rows = build_quarantine_rows(column=columns)
    stale_keys = touched.selectExpr("'column' AS relation", "resource_id")
    if of_crawl is not None:
        previous_rejects = store.read("quarantine", rows.schema).filter(
            "relation != 'column'"
        )
        rows = rows.union(of_crawl)
        stale_keys = stale_keys.union(previous_rejects.select(*key).distinct())
    store.upsert("quarantine", rows, key, stale_keys)


def raise_on_rejects(store: Store) -> None:
    """Raise :class:`ConstraintError` if the staged quarantine table contains any rejected entries or columns."""
    reject_counts = (
        store.read("quarantine")
        .filter("relation != 'file'")
        .groupBy("relation", "reason")
        .count()
        .collect()
    )
    if reject_counts:
        raise ConstraintError(
            "; ".join(
                f"{relation}: {reason} ({n})"
                for relation, reason, n in sorted(reject_counts)
            )
        )


def publish(store: Store, validate: bool = True) -> Store:
    """Validate the staged tables' primary key, foreign key and not-null constraints, and commit only if all pass."""
    if validate:
        constraints = dict(CONSTRAINTS)
        if not store.properties["catalog"]["complete_columns"]:
            constraints["columns"] = Constraints(
                COLUMN_KEY, parents=CONSTRAINTS["columns"].parents
            )
        enforce_constraints(
            {name: store.read(name) for name in constraints}, constraints
        )
    store.commit()
    attach_catalog(store)
    return store


def attach_catalog(store: Store) -> None:
    """Register the catalog's current tables and flat views in its namespace, if it has one.

    This runs after every write. Call it directly in a new session without a metastore, or if a job was interrupted
    between its commit and this step.
    """
    namespace = store.properties["catalog"].get("namespace")
    if namespace:
        attach_store(
            store, namespace, [name for name in _PUBLIC_TABLES if name in store]
        )
        for name, view in FLAT_VIEWS.items():
            definition = view.as_sql(qualified_table_name(namespace, "resources"))
            store.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {qualified_table_name(namespace, name)} AS {definition}"
            )


def apply_changes(store: Store, changes: DataFrame, validate: bool = True) -> None:
    """Apply a batch of inserts, updates and deletes. Batches may arrive out of order and may be replayed.

    Validation scans the keys of all tables. With ``validate=False``, reads are pruned to rows near the changed ids.
    """
    latest_changes = stage_latest_changes(store, changes)
    write_resources(
        store,
        repartition_small_scan(
            latest_changes.filter(f"NOT {IS_DELETE}"), "resource_id"
        ),
        "change",
        latest_changes.filter(IS_DELETE),
    )
    publish(store, validate)
