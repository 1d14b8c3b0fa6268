"""Build a typed table for each resource, with its schema from the catalog and its rows from the downloaded dataset."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DataType, StructField, StructType

from portalyard.operators.catalog.table_definitions import (
    eligible_tables,
    route_domains,
)
from portalyard.operators.datasets.typed import (
    LOAD_TYPES,
    convert_rows,
    failed_values,
    loaded_rows,
    typed_definitions,
    typed_table,
)
from portalyard.session import run_concurrently
from portalyard.sources.namespace import (
    register_external_table,
    sanitize_catalog_name,
    create_namespace,
)
from portalyard.sources.store import Store, with_sort_column

_TABLE_BATCH_SIZE = 256


def define_tables(resources: DataFrame, routes: DataFrame, out: str) -> Store:
    """Create the target schemas and write each resource's table definition, or why it has none, to ``definitions``."""
    store = Store(resources.sparkSession, out)
    store.write("definitions", eligible_tables(route_domains(resources, routes)))
    for schema in routes.select("schema_name").distinct().toLocalIterator():
        create_namespace(store, sanitize_catalog_name(schema.schema_name))
    store.commit()
    return store


def _table_schema(fields: list[Row]) -> StructType:
    return StructType(
        [
            StructField(
                field.name,
                DataType.fromDDL(field.type),
                metadata={"comment": field.comment} if field.comment else {},
            )
            for field in fields
        ]
    )


def recreate_tables(store: Store, schema_name: str | None = None) -> int:
    """Drop and recreate an empty table for each eligible definition, in one schema or all. Return the table count.

    Spark's catalog registers one table per call, so the definitions are streamed to it and the calls run concurrently.
    """
    definitions = store.read("definitions").filter("status = 'eligible'")
    if schema_name is not None:
        definitions = definitions.filter(definitions.schema_name == schema_name)
    folders = {}
    for schema in definitions.select("schema_name").distinct().toLocalIterator():
        namespace = sanitize_catalog_name(schema.schema_name)
        create_namespace(store, namespace)
        folders[schema.schema_name] = store.spare_folder(
            "_tables", f"schema {schema.schema_name}"
        )

    def recreate_table(table: Row) -> None:
        name = sanitize_catalog_name(table.table_name)
        folder = f"{folders[table.schema_name]}/{name}"
        store.make_folder(folder)
        register_external_table(
            store.spark,
            sanitize_catalog_name(table.schema_name),
            name,
            folder,
            _table_schema(table.fields),
        )

    n_tables = 0
    for batch in batched(
        definitions.select("schema_name", "table_name", "fields").toLocalIterator(),
        _TABLE_BATCH_SIZE,
    ):
        n_tables += len(
            run_concurrently(
                store.spark, *(partial(recreate_table, table) for table in batch)
            )
        )
    store.commit()
    return n_tables


def load_typed_tables(
    records: DataFrame,
    resources: DataFrame,
    out: str,
    type_map: Mapping[str, str] = LOAD_TYPES,
) -> Store:
    """Cast the datasets of stored resources to their declared types, replacing their previously loaded rows.

    Writes ``datasets`` (each dataset's columns), ``converted`` (the rows) and ``quarantine``, which lists every value
    that fails to cast. Such a value is never coerced to null; its entire row is excluded from the typed table.
    Datasets absent from ``records`` keep their existing rows.
    """
    store = Store(records.sparkSession, out)
    definitions = store.upsert(
        "datasets", typed_definitions(records, resources, type_map), ["path"]
    )
    converted = with_sort_column(convert_rows(records, definitions), "path")
    upserted = store.upsert("converted", converted, ["path"], replacing=definitions)
    store.upsert("quarantine", failed_values(upserted), ["path"], replacing=definitions)
    store.commit()
    return store


def open_typed_table(store: Store, path: str) -> DataFrame:
    """Return a loaded dataset as a DataFrame with its own column names, types and comments."""
    datasets = store.read("datasets")
    rows = loaded_rows(store.read("converted"))
    definition = datasets.filter(datasets.path == path).first()
    if definition is None:
        raise KeyError(f"no dataset was loaded from {path}")
    return typed_table(
        rows.filter(rows.path == path),
        definition.names,
        definition.column_types,
        definition.comments,
    )


def materialize_table(store: Store, path: str, namespace: str, table: str) -> None:
    """Write a loaded dataset to Parquet and register it as a table in Spark's catalog, replacing any existing one."""
    df = open_typed_table(store, path)
    folder = store.spare_folder("_tables", f"table {namespace}.{table}")
    df.write.parquet(folder)
    create_namespace(store, namespace)
    register_external_table(store.spark, namespace, table, folder, df.schema)
    store.commit()
