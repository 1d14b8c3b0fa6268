"""Queries that read, profile and infer types for the downloaded datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portalyard.jobs import datasets as jobs
from portalyard.jobs import mapping
from portalyard.jobs.typed_tables import load_typed_tables
from portalyard.operators.datasets import (
    declared,
    profiling,
    records,
    type_rules,
    typed_cells,
)
from portalyard.operators.datasets.typed import load_report, loaded_rows
from portalyard.sources.inputs import read_input, repartition_small_scan
from portalyard.sources.scratch import new_scratch_folder


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dataset_records")


def _read_stored_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_resources")


def discover_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify dataset files and their portal, delimiter and column names, using only the header records."""
    return records.discover_datasets(_read_records(spark, data_dir)).drop(
        "labels", "n_columns"
    )


def map_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each dataset as a table and return its column, row, malformed record and ragged record counts."""
    registry = mapping.map_datasets(
        _read_records(spark, data_dir), new_scratch_folder(spark, "registry")
    ).read("registry")
    return registry.select(
        "path",
        "resource_id",
        "table_name",
        "n_columns",
        "n_rows",
        "n_malformed",
        "n_ragged",
    )


def dataset_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sort each column's distinct values, typed as in the datasets' SQL tables (9 sorts before 10)."""
    return typed_cells.sorted_values(_read_records(spark, data_dir))


def dataset_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of all datasets, parsed from their headers."""
    return records.dataset_columns(_read_records(spark, data_dir))


def dataset_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows and cells of all datasets into one table, regardless of column count."""
    return jobs.write_rows(
        _read_records(spark, data_dir), new_scratch_folder(spark, "cells")
    ).read("rows")


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with invalid quoting, which are excluded from all other results."""
    return records.malformed_records(_read_records(spark, data_dir))


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of each dataset with its column names."""
    return records.preview_datasets(_read_records(spark, data_dir), n=3)


def dataset_export_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each dataset as TSV and return the written lines."""
    return jobs.export_tsv(
        _read_records(spark, data_dir), new_scratch_folder(spark, "export")
    ).read("lines")


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive, zero-based row number to each downloaded record."""
    return records.number_records(_read_records(spark, data_dir))


def cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each cell's type independently as null, integer, real or text."""
    return profiling.cell_types(_read_records(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's columns covered by the type signatures of :func:`profile_datasets`, in order."""
    return profiling.profile_columns(
        records.discover_datasets(_read_records(spark, data_dir))
    ).filter("size(cids) > 0")


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's rows by the combination of cell types in its first ten columns."""
    return jobs.write_profile(
        _read_records(spark, data_dir), new_scratch_folder(spark, "profile")
    ).read("profile")


def type_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text values in otherwise numeric columns."""
    return profiling.type_outliers(_read_records(spark, data_dir))


def cell_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find association rules between each dataset's cell types, e.g. one column is null whenever another is text."""
    return type_rules.cell_type_rules(_read_records(spark, data_dir))


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each dataset column."""
    return profiling.column_statistics(_read_records(spark, data_dir))


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count as a cheap screen for candidate keys and code lists."""
    return profiling.approx_column_distinct(_read_records(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of each column's numeric values."""
    return profiling.approx_column_quantiles(_read_records(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 2% per column name, such as codes and placeholders."""
    return profiling.frequent_values(
        _read_records(spark, data_dir), min_share=0.02
    ).withColumnRenamed("n", "approx_count")


def header_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the columns declared in the catalog."""
    return declared.header_catalog_match(
        _read_records(spark, data_dir), _read_stored_resources(spark, data_dir)
    )


def declared_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type and check whether its values are compatible with the declared type."""
    return declared.declared_type_check(
        repartition_small_scan(_read_records(spark, data_dir), "path", "record_no"),
        _read_stored_resources(spark, data_dir),
    )


def typed_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset with its declared types, and report loaded and failed values per column."""
    store = load_typed_tables(
        _read_records(spark, data_dir),
        _read_stored_resources(spark, data_dir),
        new_scratch_folder(spark, "typed"),
    )
    return load_report(
        store.read("datasets"),
        loaded_rows(store.read("converted")),
        store.read("quarantine"),
    )
