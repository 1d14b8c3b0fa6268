"""Back up a namespace to another location and attach the backup for querying."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from portalyard.functions.sql import identifier, literal, literals
from portalyard.sources.namespace import (
    attach_store,
    drop_external_table,
    qualified_table_name,
    list_table_names,
)
from portalyard.sources.store import Store

_TABLE_STATS_SCHEMA = "table_name string, column_names array<string>, n_rows bigint, n_nulls bigint, n_text_bytes bigint"


def copy_schema(spark: SparkSession, namespace: str, destination: str) -> Store:
    """Copy every table in a namespace. An existing backup at the destination stays valid until the new one commits."""
    backup = Store(spark, destination)
    backup.forget(*backup.names)
    backup.replace_all(
        **{
            name: spark.table(qualified_table_name(namespace, name))
            for name in list_table_names(spark, namespace)
        }
    )
    backup.commit()
    return backup


def attach_backup(spark: SparkSession, location: str, namespace: str) -> None:
    """Register a backup as a queryable namespace, detaching tables that exist only in its earlier versions."""
    backup = Store(spark, location)
    attach_store(backup, namespace)
    for name in set(list_table_names(spark, namespace)) - set(backup.names):
        properties = dict(
            row[:2]
            for row in spark.sql(
                f"DESCRIBE EXTENDED {qualified_table_name(namespace, name)}"
            ).collect()
        )
        if backup.holds(properties.get("Location", "/")):
            drop_external_table(spark, namespace, name)


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each table's column names and row, null and string byte counts, to reconcile a copy with its source."""

    def describe_table(name: str) -> DataFrame:
        table = spark.table(qualified_table_name(namespace, name))
        null_counts = (
            f"count_if({identifier(column)} IS NULL)" for column in table.columns
        )
        string_columns = (
            field.name
            for field in table.schema
            if isinstance(field.dataType, StringType)
        )
        byte_counts = (
            f"coalesce(sum(octet_length({identifier(column)})), 0)"
            for column in string_columns
        )
        return table.selectExpr(
            literal(name),
            f"array({literals(table.columns)})",
            "count(*)",
            " + ".join(null_counts),
            " + ".join(["0L", *byte_counts]),
        )

    empty_df = spark.createDataFrame([], _TABLE_STATS_SCHEMA).limit(0)
    return reduce(
        DataFrame.union,
        map(describe_table, list_table_names(spark, namespace)),
        empty_df,
    )
