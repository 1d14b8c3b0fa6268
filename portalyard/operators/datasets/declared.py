"""Compare the schema of each downloaded dataset with the schema that the catalog declares for the same resource.

A dataset column matches the first catalog column whose name or field name, trimmed and lower-cased, equals its label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.cells import value_type
from portalyard.functions.sql import to_columns, map_lookup, with_column_evaluated_once
from portalyard.operators.catalog.envelopes import COLUMN_ARRAYS, with_members
from portalyard.operators.datasets.records import (
    body_records,
    discover_datasets,
    explode_field_values,
    with_fields,
)

# Maps each catalog type that constrains a column's values to the expected value type.
_DECLARED_TYPE_MAP = {"Number": "integer", "Calendar date": "date", "Date": "timestamp"}

# Bitmask of the column types compatible with each value type. A column's mask is the bitwise AND of its values' masks.
_TYPE_COMPATIBILITY_MASKS = {
    "integer": 0b0011,
    "real": 0b0010,
    "date": 0b0100,
    "timestamp": 0b1000,
    "text": 0,
}


def match_datasets(
    datasets: DataFrame, resources: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the resource's column arrays and ``matches``: each dataset column's index in them, or null if unmatched."""
    declared = with_members(
        resources.select("resource_id", "envelope"), *COLUMN_ARRAYS
    ).drop("envelope")
    # Interleave names and field names so that the first match belongs to the earliest catalog column.
    aliases_expr = """flatten(transform(columns_name, (name, index) ->
        array(lower(trim(name)), lower(trim(get(columns_field_name, index))))))"""
    joined = with_column_evaluated_once(
        datasets.join(declared, "resource_id", how), "aliases", aliases_expr
    )
    matches_expr = """transform(transform(labels, label -> array_position(aliases, label)),
        hit -> IF(hit > 0, int((hit - 1) DIV 2), NULL))"""
    return with_column_evaluated_once(joined, "matches", matches_expr).drop("aliases")


def declared_columns(records: DataFrame, resources: DataFrame) -> DataFrame:
    """Return every dataset column with its catalog ``declared_type`` and ``description``, or nulls if unmatched."""
    matched = match_datasets(discover_datasets(records), resources, "left")
    columns_expr = """transform(matches, (hit, cid) -> named_struct(
        'cid', cid, 'name', names[cid], 'label', labels[cid],
        'declared_type', get(columns_datatype, hit), 'description', get(columns_description, hit)))"""
    return matched.selectExpr(
        "path", "portal", "resource_id", f"inline({columns_expr})"
    )


def header_catalog_match(records: DataFrame, resources: DataFrame) -> DataFrame:
    """Classify each column of a stored resource's dataset as ``in_place``, ``moved``, ``undeclared`` or ``missing``."""
    present_expr = """transform(matches, (hit, cid) -> named_struct(
        'cid', cid, 'field_number', hit + 1, 'header_name', names[cid], 'field_name', get(columns_field_name, hit),
        'status', CASE WHEN hit IS NULL THEN 'undeclared' WHEN hit = cid THEN 'in_place' ELSE 'moved' END))"""
    unmatched_expr = "array_except(transform(coalesce(columns_name, array()), (name, index) -> index), matches)"
    missing_expr = f"""transform({unmatched_expr}, index -> named_struct(
        'cid', int(NULL), 'field_number', index + 1, 'header_name', string(NULL),
        'field_name', get(columns_field_name, index), 'status', 'missing'))"""
    return match_datasets(discover_datasets(records), resources).selectExpr(
        "path", f"inline(concat({present_expr}, {missing_expr}))"
    )


def observed_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each non-empty field, as ``(path, cid, observed_type)``.

    Duplicate records cannot change the result, so deduplication and its shuffle are skipped.
    """
    values = explode_field_values(with_fields(body_records(records))).filter(
        "value IS NOT NULL"
    )
    type_to_mask = " ".join(
        f"WHEN '{name}' THEN {mask}" for name, mask in _TYPE_COMPATIBILITY_MASKS.items()
    )
    mask_to_type = " ".join(
        f"WHEN {mask} THEN '{name}'" for name, mask in _TYPE_COMPATIBILITY_MASKS.items()
    )
    value_types = values.selectExpr(
        "path", "cid", f"{value_type('value')} AS value_type"
    )
    return value_types.groupBy("path", "cid").agg(
        *to_columns(
            f"CASE bit_and(CASE value_type {type_to_mask} END) {mask_to_type} END AS observed_type"
        )
    )


def declared_type_check(records: DataFrame, resources: DataFrame) -> DataFrame:
    """Return each column's observed and declared types, and whether the declared type ``fits`` the values."""
    column_types = declared_columns(records, resources).join(
        observed_types(records), ["path", "cid"], "left"
    )
    fits_expr = f"observed_type IS NULL OR {map_lookup('declared_type', _DECLARED_TYPE_MAP, 'any')} IN ('any', observed_type)"
    return column_types.selectExpr(
        "path",
        "cid",
        "coalesce(observed_type, 'empty') AS observed_type",
        "declared_type",
        f"IF(declared_type IS NULL, NULL, {fits_expr}) AS fits",
    )
