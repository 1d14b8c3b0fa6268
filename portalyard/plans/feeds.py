"""Streaming queries over the input tables. Each processes all available data and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portalyard.jobs.catalog import store_catalog
from portalyard.operators.catalog.envelopes import with_members
from portalyard.sources.inputs import read_input, stream_input
from portalyard.sources.scratch import new_scratch_folder
from portalyard.streaming.catalog import (
    make_alert_merger,
    apply_change_batch,
    count_changes,
    ingest_files,
)
from portalyard.streaming.feeds import process_available_batches
from portalyard.streaming.lag import match_changes_to_crawls, keep_first_sightings
from portalyard.streaming.profile import count_cell_types, type_profile


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest crawled catalog files as they arrive and return the latest version of each resource."""
    store = process_available_batches(
        stream_input(spark, data_dir, "crawl_files"),
        new_scratch_folder(spark, "ingest"),
        ingest_files,
    )
    return store.read("resources").drop("pos")


def stream_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of inserts, updates and deletes to the stored catalog, handling late and duplicate events."""
    output_dir = new_scratch_folder(spark, "catalog")
    store_catalog(
        read_input(spark, data_dir, "stored_resources"), output_dir, indexes=()
    )
    store = process_available_batches(
        stream_input(spark, data_dir, "resource_changes"),
        output_dir,
        apply_change_batch,
    )
    resources = with_members(store.read("resources"), "n_columns").withColumnRenamed(
        "change_id", "last_change_id"
    )
    return resources.select(
        "resource_id", "domain", "name", "description", "n_columns", "last_change_id"
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per saved search and resource when an incoming change makes the resource match."""
    merge_batch = make_alert_merger(read_input(spark, data_dir, "search_requests"))
    store = process_available_batches(
        stream_input(spark, data_dir, "resource_changes"),
        new_scratch_folder(spark, "alerts"),
        merge_batch,
    )
    return store.read("alerts")


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per portal and day."""
    store = process_available_batches(
        stream_input(spark, data_dir, "resource_changes"),
        new_scratch_folder(spark, "counts"),
        count_changes,
    )
    return store.read("daily_counts")


def stream_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count the cell types in each dataset's first ten columns."""
    record_stream = stream_input(spark, data_dir, "dataset_records")
    return type_profile(
        process_available_batches(
            record_stream, new_scratch_folder(spark, "profile"), count_cell_types
        )
    )


def stream_crawl_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from each change to its first appearance in a crawl, including changes not yet crawled."""
    crawl_matches = match_changes_to_crawls(
        *(
            stream_input(spark, data_dir, name)
            for name in ("resource_changes", "crawl_files")
        )
    )
    return process_available_batches(
        crawl_matches, new_scratch_folder(spark, "lags"), keep_first_sightings
    ).read("lags")
