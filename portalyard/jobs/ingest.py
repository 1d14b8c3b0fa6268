"""Incremental ingestion of raw catalog files into the ``blobs`` table: read only newer files, write only changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from portalyard.operators.catalog.blobs import changed_blobs, changed_files
from portalyard.operators.catalog.crawls import (
    catalog_files,
    crawl_numbers,
    files_for_crawls,
)
from portalyard.sources.files import list_files, read_blobs
from portalyard.sources.store import Store

_BLOB_STATE_SCHEMA = "path string, mtime bigint, blob_checksum string"


@dataclass(frozen=True)
class Crawl:
    """A snapshot of the download folder: a ``listing`` of ``(path, mtime)`` and a function that adds ``content``."""

    listing: DataFrame
    read: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, recursive: bool = True
    ) -> Crawl:
        """Create a crawl from the files currently in a folder."""
        return cls(
            list_files(spark, folder, recursive), partial(read_blobs, folder=folder)
        )

    @classmethod
    def of_table(cls, files: DataFrame) -> Crawl:
        """Create a crawl from a table of files that already includes their content."""
        return cls(files, lambda df: df)


def stage_blobs(store: Store, crawl: Crawl) -> DataFrame:
    """Upsert a crawl's catalog files without committing, and return those with new or changed ``content``."""
    modified_files = changed_files(
        catalog_files(crawl.listing), store.read("blobs", _BLOB_STATE_SCHEMA)
    )
    blobs = changed_blobs(crawl.read(modified_files))
    crawl_no_expr = (
        "crawl_no" if "crawl_no" in blobs.columns else "int(NULL) AS crawl_no"
    )
    upserted = store.upsert(
        "blobs",
        blobs.selectExpr("path", crawl_no_expr, "mtime", "blob", "blob_checksum"),
        ["path"],
    )
    return upserted.withColumnRenamed("blob", "content")


def ingest_folder(
    spark: SparkSession, folder: str, out: str, recursive: bool = True
) -> Store:
    """Ingest new and changed catalog files from a download folder into the store."""
    store = Store(spark, out)
    stage_blobs(store, Crawl.of_folder(spark, folder, recursive))
    store.commit()
    return store


def ingest_crawls(crawls: DataFrame, out: str) -> Store:
    """Ingest a table of numbered crawls in order, one commit each. A restart resumes after the last committed crawl."""
    store = Store(crawls.sparkSession, out)
    for crawl_no in crawl_numbers(crawls):
        if crawl_no > store.properties.get("last_crawl", crawl_no - 1):
            stage_blobs(store, Crawl.of_table(files_for_crawls(crawls, crawl_no)))
            store.properties["last_crawl"] = crawl_no
            store.commit()
    if "blobs" not in store:
        stage_blobs(store, Crawl.of_table(crawls))
        store.commit()
    return store
