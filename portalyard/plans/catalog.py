"""Views and reports over the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portalyard.jobs.typed_tables import define_tables
from portalyard.operators.catalog import changes, columns, resources, table_definitions
from portalyard.operators.catalog.envelopes import COLUMN_ARRAYS, with_members
from portalyard.operators.catalog.listings import read_domain_list
from portalyard.sources.inputs import read_input
from portalyard.sources.scratch import new_scratch_folder


def _read_stored_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_resources")


def resource_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commonly used fields and timestamps of each resource."""
    return resources.resource_details(_read_stored_resources(spark, data_dir))


def resource_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page view counts and last update time of each resource."""
    return resources.resource_page_views(_read_stored_resources(spark, data_dir))


def resource_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's categories in their original order."""
    return resources.resource_categories(_read_stored_resources(spark, data_dir))


def resource_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's portal tags in their original order."""
    return resources.resource_tags(_read_stored_resources(spark, data_dir))


def portal_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each portal's publishing volume, column description coverage, page views and freshness."""
    return resources.portal_overview(_read_stored_resources(spark, data_dir))


def top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten resources in each category by last month's page views."""
    return resources.top_resources(_read_stored_resources(spark, data_dir), n=10)


def resource_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each resource with its validity period."""
    return changes.resource_history(
        _read_stored_resources(spark, data_dir),
        read_input(spark, data_dir, "resource_changes"),
    )


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resource column."""
    return columns.catalog_columns(_read_stored_resources(spark, data_dir))


def shred_columns_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`catalog_columns`, but keep only the positions present in all four column arrays."""
    column_arrays = with_members(
        _read_stored_resources(spark, data_dir), *COLUMN_ARRAYS
    )
    return columns.shred_columns_zip(column_arrays.drop("domain", "envelope"))


def tabular_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources that have columns and can therefore be downloaded as tables."""
    return columns.tabular_resources(_read_stored_resources(spark, data_dir)).drop(
        "envelope"
    )


def column_array_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tabular resource for length mismatches between its four column arrays."""
    return columns.audit_column_arrays(_read_stored_resources(spark, data_dir))


def column_position_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources that have a column at each of the first 10,000 positions."""
    return columns.column_position_usage(
        _read_stored_resources(spark, data_dir), positions=10_000
    )


def field_name_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field names shared across resources (candidate join keys) with their declared types."""
    return columns.field_name_usage(_read_stored_resources(spark, data_dir))


def nest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest resources and their columns into documents per portal, paginated at 1,000 resources."""
    listings = read_domain_list(read_input(spark, data_dir, "domain_lists"))
    return columns.nest_catalog(
        listings, _read_stored_resources(spark, data_dir), page_size=1000
    )


def typed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names, Spark types and comments of each resource's columns."""
    return table_definitions.typed_columns(_read_stored_resources(spark, data_dir))


def positional_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an all-string schema with collision-free column names for each resource."""
    return table_definitions.positional_columns(_read_stored_resources(spark, data_dir))


def typed_tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define a typed table for each eligible resource in its portal's schema, and report skipped resources."""
    routes = read_input(spark, data_dir, "schema_routes")
    store = define_tables(
        _read_stored_resources(spark, data_dir),
        routes,
        new_scratch_folder(spark, "definitions"),
    )
    definitions = store.read("definitions")
    return definitions.selectExpr(
        "resource_id",
        "schema_name",
        "table_name",
        "n_columns",
        "status",
        "fields.type AS column_types",
    )
