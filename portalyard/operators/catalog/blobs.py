"""Incremental ingestion of downloaded raw catalog files into a ``(path, mtime, blob, blob_checksum)`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.paths import checksum
from portalyard.functions.sql import with_column_evaluated_once


def changed_files(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return the files newer than their stored blob (or than time 0 if there is none), with ``stored_checksum``."""
    stored = blobs.selectExpr(
        "path", "mtime AS stored_mtime", "blob_checksum AS stored_checksum"
    )
    return (
        files.join(stored, "path", "left")
        .filter("mtime > coalesce(stored_mtime, 0)")
        .drop("stored_mtime")
    )


def blob_checksums(files: DataFrame) -> DataFrame:
    """Drop unreadable files, rename ``content`` to ``blob`` and add ``blob_checksum``."""
    readable = files.filter("content IS NOT NULL").withColumnRenamed("content", "blob")
    return with_column_evaluated_once(readable, "blob_checksum", checksum("blob"))


def changed_blobs(loaded_files: DataFrame) -> DataFrame:
    """Return blobs for the :func:`changed_files` whose checksum differs, skipping files where only mtime changed."""
    changed = blob_checksums(loaded_files).filter(
        "NOT blob_checksum <=> stored_checksum"
    )
    return changed.drop("stored_checksum").dropDuplicates(["path"])
