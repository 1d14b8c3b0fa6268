"""Derive table definitions from each resource's column metadata in the catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from portalyard.functions.sql import let, literal, map_lookup
from portalyard.operators.catalog.envelopes import COLUMN_ARRAYS, with_members
from portalyard.operators.joins import join_lookup

# Catalog type (exact match) -> Spark type. Text, URL, geometry and all other types map to string.
SPARK_TYPES = {"Number": "bigint", "Date": "timestamp_ntz", "Calendar date": "date"}

DEFAULT_SCHEMA = "default"

# Downstream databases reject or truncate names of this length or longer.
LONG_FIELD_NAME = 100

_FIELD_NAME = "get(columns_field_name, _index)"
_POSITIONAL_NAME = f"concat('f_', string(_index + 1), '_', coalesce({_FIELD_NAME}, ''))"


def _fields_expr(name_expr: str, type_map: Mapping[str, str]) -> str:
    spark_type = map_lookup("get(columns_datatype, _index)", type_map, "string")
    field_expr = f"named_struct('name', {name_expr}, 'type', {spark_type}, 'comment', get(columns_description, _index))"
    return f"transform(columns_name, (_name, _index) -> {field_expr})"


def _table_schemas(resources: DataFrame, fields_expr: str) -> DataFrame:
    tabular = with_members(resources, "n_columns", *COLUMN_ARRAYS).filter(
        "n_columns > 0"
    )
    return tabular.selectExpr("resource_id", f"{fields_expr} AS fields")


def typed_columns(
    resources: DataFrame, type_map: Mapping[str, str] = SPARK_TYPES
) -> DataFrame:
    """Return ``(resource_id, fields)`` per tabular resource: each column's name, Spark type and comment, in order."""
    return _table_schemas(resources, _fields_expr(_FIELD_NAME, type_map))


def positional_columns(resources: DataFrame) -> DataFrame:
    """Like :func:`typed_columns`, but with string types and collision-free names ``f_<field_number>_<field_name>``."""
    return _table_schemas(resources, _fields_expr(_POSITIONAL_NAME, {}))


def route_domains(resources: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``schema_name`` from the ``(domain, schema_name)`` routes, falling back to the default schema."""
    routed = join_lookup(
        resources,
        routes.select("domain", "schema_name"),
        ["domain"],
        "left",
        spread_by=["resource_id"],
    )
    return routed.selectExpr(
        *resources.columns,
        f"coalesce(schema_name, {literal(DEFAULT_SCHEMA)}) AS schema_name",
    )


def eligible_tables(
    resources: DataFrame, type_map: Mapping[str, str] = SPARK_TYPES
) -> DataFrame:
    """Replace ``envelope`` with ``table_name``, ``n_columns``, ``status`` and, for ``eligible`` resources, ``fields``.

    A table falls back to positional column names if any of its field names is missing or collides with another.
    """
    field_names = f"transform(columns_name, (_name, _index) -> coalesce(lower({_FIELD_NAME}), ''))"
    has_valid_names = let(
        "_names",
        field_names,
        "NOT array_contains(_names, '') AND size(array_distinct(_names)) = size(_names)",
    )
    status_expr = f"""CASE
        WHEN n_columns = 0 THEN 'no_columns'
        WHEN exists(slice(columns_field_name, 1, n_columns), name -> length(name) >= {LONG_FIELD_NAME})
            THEN 'long_field_name'
        ELSE 'eligible'
    END"""
    fields_expr = f"IF({has_valid_names}, {_fields_expr(_FIELD_NAME, type_map)}, {_fields_expr(_POSITIONAL_NAME, type_map)})"
    return (
        with_members(resources, "n_columns", *COLUMN_ARRAYS)
        .selectExpr(
            "*",
            "concat('r_', replace(resource_id, '-', '_')) AS table_name",
            f"{status_expr} AS status",
        )
        .selectExpr("*", f"IF(status = 'eligible', {fields_expr}, NULL) AS fields")
        .drop("envelope", *COLUMN_ARRAYS)
    )
