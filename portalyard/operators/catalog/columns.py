"""Catalog column metadata, which an envelope stores in four parallel arrays that may differ in length."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.cells import normalize_column_name
from portalyard.functions.sql import to_columns, length_of
from portalyard.operators.catalog.envelopes import COLUMN_ARRAYS, with_members
from portalyard.operators.ordering import number_rows, integer_range

COLUMN_KEY = ("resource_id", "field_number")
COLUMN_FIELDS = ("field_name", "data_type", "name", "description")
REQUIRED_COLUMN_FIELDS = ("data_type", "name", "description")

_MIN_ARRAY_LENGTH = f"least({', '.join(map(length_of, COLUMN_ARRAYS))})"
_COLUMN_LIST = """transform(coalesce(columns_name, array()), (_name, _index) -> named_struct(
    'field_number', _index + 1,
    'field_name', get(columns_field_name, _index),
    'data_type', get(columns_datatype, _index),
    'name', _name,
    'description', get(columns_description, _index)))"""


def shred_columns(df: DataFrame) -> DataFrame:
    """Explode the four arrays into one row per element of ``columns_name``, padding shorter arrays with null."""
    return df.selectExpr("*", f"inline({_COLUMN_LIST})").drop(*COLUMN_ARRAYS)


def shred_columns_zip(df: DataFrame) -> DataFrame:
    """Like :func:`shred_columns`, but truncate to the shortest of the four arrays."""
    return df.selectExpr(
        "*", f"inline(slice({_COLUMN_LIST}, 1, {_MIN_ARRAY_LENGTH}))"
    ).drop(*COLUMN_ARRAYS)


def catalog_columns(resources: DataFrame, *members: str) -> DataFrame:
    """Return one row per column of each resource, including any additional envelope ``members``."""
    unpacked = with_members(
        resources.select("resource_id", "envelope"), *members, *COLUMN_ARRAYS
    )
    return shred_columns(unpacked.drop("envelope"))


def tabular_resources(
    resources: DataFrame, array_name: str = "columns_name"
) -> DataFrame:
    """Return the resources whose ``array_name`` array describes at least one column."""
    return (
        with_members(resources, array_name)
        .filter(f"{length_of(array_name)} > 0")
        .drop(array_name)
    )


def audit_column_arrays(resources: DataFrame) -> DataFrame:
    """Return each tabular resource's array lengths. If they are ``ragged``, the two shred functions can disagree."""
    length_columns = ("n_names", "n_field_names", "n_types", "n_descriptions")
    lengths = with_members(resources, *COLUMN_ARRAYS).selectExpr(
        "resource_id",
        *(
            f"{length_of(array)} AS {alias}"
            for array, alias in zip(COLUMN_ARRAYS, length_columns)
        ),
    )
    min_length, max_length = (
        f"{func}({', '.join(length_columns)})" for func in ("least", "greatest")
    )
    tabular = lengths.filter("n_names > 0 OR n_field_names > 0")
    return tabular.selectExpr(
        "*", f"{min_length} AS n_complete", f"{min_length} != {max_length} AS ragged"
    )


def nest_catalog(
    domains: DataFrame, resources: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Return ``(domain, page_no, resources)``: each portal's resources in id order, with their ordered columns nested.

    Pagination keeps documents small for large portals. A portal in ``domains`` without resources gets one empty page.
    """
    resources_with_domain = resources.filter("domain IS NOT NULL")
    page_numbers = number_rows(
        resources_with_domain.select("domain", "resource_id"),
        ["resource_id"],
        within=["domain"],
    ).selectExpr("domain", "resource_id", f"int(i DIV {page_size:d}) AS page_no")
    documents = with_members(resources_with_domain, "name", *COLUMN_ARRAYS).selectExpr(
        "resource_id",
        f"struct(resource_id, name, {_COLUMN_LIST} AS columns) AS document",
    )
    empty_pages = domains.filter("domain IS NOT NULL").selectExpr(
        "domain", "0 AS page_no"
    )
    return (
        documents.join(page_numbers, "resource_id")
        .unionByName(empty_pages, allowMissingColumns=True)
        .groupBy("domain", "page_no")
        .agg(*to_columns("sort_array(collect_list(document)) AS resources"))
    )


def column_position_usage(resources: DataFrame, positions: int = 10_000) -> DataFrame:
    """For each position ``i``, count the resources with exactly ``i`` columns and those with more."""
    widths = with_members(resources, "n_columns").selectExpr(
        f"least(n_columns, {positions:d}) AS i", "1 AS n"
    )
    empty_bins = integer_range(resources.sparkSession, positions).selectExpr(
        "i", "0 AS n"
    )
    histogram = (
        widths.union(empty_bins).groupBy("i").agg(*to_columns("sum(n) AS n_with_width"))
    )
    # The histogram has at most positions + 1 rows, so an unpartitioned window is safe.
    n_wider_expr = "sum(n_with_width) OVER (ORDER BY i DESC) - n_with_width AS n_wider"
    return histogram.selectExpr("*", n_wider_expr).filter(f"i < {positions:d}")


def field_name_usage(resources: DataFrame) -> DataFrame:
    """Return usage counts and the most common declared type for field names shared by at least two resources."""
    columns = shred_columns(with_members(resources, *COLUMN_ARRAYS))
    normalized = columns.selectExpr(
        f"{normalize_column_name('field_name')} AS field_name",
        "resource_id",
        "domain",
        "data_type",
    )
    dimensions = ("resource_id", "domain", "data_type")
    # One row per field name and distinct value of each dimension, with the other two dimensions null.
    dimension_counts = (
        normalized.filter("field_name != ''")
        .groupingSets(
            [("field_name", dimension) for dimension in dimensions],
            "field_name",
            *dimensions,
        )
        .agg(*to_columns("count(*) AS n"))
    )
    usage = dimension_counts.groupBy("field_name").agg(
        *to_columns(
            "sum(IF(resource_id IS NULL, 0, n)) AS n_columns",
            "count(resource_id) AS n_resources",
            "count(domain) AS n_domains",
            "int(count(data_type)) AS n_types",
            "min_by(data_type, struct(-n, data_type)) FILTER (WHERE data_type IS NOT NULL) AS main_type",
        )
    )
    return usage.filter("n_resources >= 2")


def schema_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the columns that were ``added``, ``dropped`` or ``retyped`` in resources present in both snapshots.

    Each snapshot has one row per ``resource_id`` with the column arrays. Columns are matched by field name.
    """
    schema_expr = """transform(coalesce(columns_name, array()), (_name, _index) -> named_struct(
        'field_name', get(columns_field_name, _index), 'number', _index + 1, 'type', get(columns_datatype, _index)))"""
    schemas = old.selectExpr("resource_id", f"{schema_expr} AS old").join(
        new.selectExpr("resource_id", f"{schema_expr} AS new"), "resource_id"
    )
    columns = (
        schemas.filter("old != new")
        .selectExpr("resource_id", "posexplode(array(old, new)) AS (side, columns)")
        .selectExpr("resource_id", "side", "inline(columns)")
        .filter("field_name IS NOT NULL")
    )
    paired = columns.groupBy("resource_id", "field_name").agg(
        *to_columns(
            "min(struct(number, type)) FILTER (WHERE side = 0) AS old",
            "min(struct(number, type)) FILTER (WHERE side = 1) AS new",
        )
    )
    change_expr = """CASE
        WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' WHEN NOT old.type <=> new.type THEN 'retyped'
    END"""
    return paired.selectExpr(
        "resource_id",
        "field_name",
        f"{change_expr} AS change",
        "old.type AS old_type",
        "new.type AS new_type",
        "old.number AS old_number",
        "new.number AS new_number",
    ).filter("change IS NOT NULL")
