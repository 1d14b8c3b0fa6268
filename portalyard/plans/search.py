"""Plans for building full-text indexes of the stored catalog and searching it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portalyard.jobs.catalog import store_catalog
from portalyard.jobs.search import run_saved_searches
from portalyard.jobs.upkeep import split_into_batches, maintain_index, write_index
from portalyard.operators.search import lookup, saved
from portalyard.operators.search.index import COLUMN_INDEX, RESOURCE_INDEX, TextIndex
from portalyard.sources.inputs import read_input, repartition_small_scan
from portalyard.sources.scratch import new_scratch_folder
from portalyard.sources.store import Store

_INDEX_UPDATE_BATCHES = 2


def _read_stored_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_input(spark, data_dir, "stored_resources"), "resource_id"
    )


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "search_requests")


def _write_index(spark: SparkSession, data_dir: str, index: TextIndex) -> Store:
    return write_index(
        _read_stored_resources(spark, data_dir),
        index,
        new_scratch_folder(spark, "index"),
    )


def _build_incremental_index(
    spark: SparkSession, data_dir: str, index: TextIndex
) -> DataFrame:
    store = _write_index(spark, data_dir, index)
    for batch in split_into_batches(
        read_input(spark, data_dir, "resource_changes"), _INDEX_UPDATE_BATCHES
    ):
        maintain_index(store, index, batch)
    return store.read(index.name)


def index_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the index over the names and descriptions of all resources."""
    return _write_index(spark, data_dir, RESOURCE_INDEX).read(RESOURCE_INDEX.name)


def index_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the index over the field names, names and descriptions of all columns."""
    return _write_index(spark, data_dir, COLUMN_INDEX).read(COLUMN_INDEX.name)


def resource_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resource index after applying the change feed to it in batches."""
    return _build_incremental_index(spark, data_dir, RESOURCE_INDEX)


def column_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column index after applying the change feed to it in batches."""
    return _build_incremental_index(spark, data_dir, COLUMN_INDEX)


def search_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns whose description contains ``sqft``, with the term highlighted."""
    return lookup.search_columns(
        read_input(spark, data_dir, "stored_resources"), "sqft"
    )


def search_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources whose name or description contains ``water``, with the term highlighted."""
    return lookup.search_resources(
        read_input(spark, data_dir, "stored_resources"), "water"
    )


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the resources that contain all query terms and no excluded terms."""
    return saved.search_boolean(
        index_resources(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the columns whose description contains the query as an exact phrase."""
    return saved.search_phrase(
        index_columns(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def search_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the ten most common prefix completions of its last term."""
    return saved.search_completions(
        index_resources(spark, data_dir), _read_search_requests(spark, data_dir), n=10
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the top ten resources by BM25 score."""
    n_resources = read_input(spark, data_dir, "stored_resources").count()
    return saved.search_ranked(
        index_resources(spark, data_dir),
        n_resources,
        _read_search_requests(spark, data_dir),
        n=10,
    )


def catalog_search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return ten hits from the stored resource and column indexes, phrase matches first."""
    store = store_catalog(
        read_input(spark, data_dir, "stored_resources"),
        new_scratch_folder(spark, "catalog"),
    )
    return run_saved_searches(
        store, _read_search_requests(spark, data_dir), "page", n=10
    )
