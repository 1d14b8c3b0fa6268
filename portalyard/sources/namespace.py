"""Namespace and table management in the Spark catalog.

Only external tables and views are created here, so attaching, replacing or dropping them never modifies data files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from portalyard.functions.sql import identifier, literal
from portalyard.session import run_concurrently
from portalyard.sources.store import Store

_MULTIPART_VIEW_COMMENT = "The current rows of a table that is stored in parts"


def sanitize_catalog_name(name: str) -> str:
    """Lowercase ``name`` and replace characters that the Spark catalog does not allow with underscores."""
    return re.sub("[^a-z0-9_]", "_", name.lower()) or "_"


def generate_unique_namespace(prefix: str) -> str:
    """Return a namespace name with a random suffix, so that runs do not collide."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def qualified_table_name(namespace: str, table: str) -> str:
    """Return the quoted, fully qualified name of a table."""
    return f"{identifier(namespace)}.{identifier(table)}"


def create_namespace(store: Store, namespace: str) -> None:
    """Create a namespace if it does not exist, with its default location under the store's root."""
    location = literal(f"{store.root}/_namespaces/{namespace}")
    store.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {identifier(namespace)} LOCATION {location}"
    )


def list_table_names(spark: SparkSession, namespace: str) -> list[str]:
    """Return the sorted names of the tables and permanent views in a namespace."""
    tables = spark.sql(f"SHOW TABLES IN {identifier(namespace)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def drop_external_table(spark: SparkSession, namespace: str, table: str) -> None:
    """Drop an external table if it exists. Raise for a managed table, since dropping it would delete its data."""
    name = qualified_table_name(namespace, table)
    if not spark.catalog.tableExists(name):
        return
    table_info = spark.catalog.getTable(name)
    if (
        table_info.tableType != "EXTERNAL"
        and table_info.description != _MULTIPART_VIEW_COMMENT
    ):
        raise ValueError(f"{name} exists and is not an external table")
    spark.sql(f"DROP {'VIEW' if table_info.tableType == 'VIEW' else 'TABLE'} {name}")


def register_external_table(
    spark: SparkSession, namespace: str, table: str, location: str, schema: StructType
) -> None:
    """Register the Parquet data at ``location`` as an external table, replacing any existing one of that name."""
    drop_external_table(spark, namespace, table)
    spark.catalog.createTable(
        qualified_table_name(namespace, table),
        path=location,
        source="parquet",
        schema=schema,
    )


def attach_store(
    store: Store, namespace: str, tables: Iterable[str] | None = None
) -> None:
    """Register the current version of a store's tables (all of them by default) in a namespace.

    A table with pending upserts is exposed as a view over its parts, so a small write never forces a full rewrite.
    """

    def attach_table(table: str) -> None:
        query = store.pending_sql(table)
        if query is None:
            register_external_table(
                store.spark,
                namespace,
                table,
                store.location(table),
                store.read(table).schema,
            )
        else:
            drop_external_table(store.spark, namespace, table)
            store.spark.sql(
                f"CREATE VIEW {qualified_table_name(namespace, table)} COMMENT {literal(_MULTIPART_VIEW_COMMENT)} AS {query}"
            )

    create_namespace(store, namespace)
    run_concurrently(
        store.spark,
        *(
            partial(attach_table, table)
            for table in (store.names if tables is None else tables)
        ),
    )
