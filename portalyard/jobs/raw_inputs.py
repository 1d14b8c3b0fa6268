"""Build the input tables from folders of raw downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalyard.functions.json import try_decode_utf8
from portalyard.functions.paths import RESOURCE_ID, file_name
from portalyard.operators.ordering import number_rows
from portalyard.sources.delimited import read_records
from portalyard.sources.files import list_files, read_blobs
from portalyard.sources.inputs import INPUT_SCHEMAS, input_path
from portalyard.sources.scratch import materialize


def _read_text_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read files with ``suffix`` as ``(i, path, text)``, numbered in path order. ``text`` is null for invalid UTF-8."""
    listing = list_files(spark, folder)
    numbered = number_rows(listing.filter(listing.path.endswith(suffix)), ["path"])
    return read_blobs(numbered, folder).selectExpr(
        "i", "path", f"{try_decode_utf8('content')} AS text"
    )


def read_domain_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``domain_lists`` from saved ``.json`` responses. File name order is treated as chronological order."""
    return _read_text_files(spark, folder, ".json").selectExpr(
        "i AS list_id", "text AS body"
    )


def read_notebooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``notebooks`` from ``.ipynb`` files."""
    return _read_text_files(spark, folder, ".ipynb").selectExpr(
        "i AS notebook_id", "text AS body"
    )


def read_layout_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``layout_docs`` from ``.xml`` files, taking each resource id from the file name prefix."""
    resource_id_expr = f"nullif(regexp_extract({file_name('path')}, '^({RESOURCE_ID})[^a-z0-9]', 1), '') AS resource_id"
    return _read_text_files(spark, folder, ".xml").selectExpr(
        "i AS doc_id", resource_id_expr, "text AS layout_xml"
    )


def read_crawl_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a download folder as crawl 1 of ``crawl_files``. Non-JSON files are listed without their content."""
    listing = list_files(spark, folder)
    is_json_file = listing.path.ilike("%.json")
    json_files = read_blobs(listing.filter(is_json_file), folder)
    all_files = json_files.unionByName(
        listing.filter(~is_json_file), allowMissingColumns=True
    )
    return materialize(
        all_files.selectExpr("path", "1 AS crawl_no", "mtime", "content")
    )


_FOLDER_READERS = {
    "domain_lists": read_domain_lists,
    "notebooks": read_notebooks,
    "layout_docs": read_layout_docs,
    "codebook_docs": read_layout_docs,
    "crawl_files": read_crawl_files,
    "dataset_records": read_records,
}


def is_parquet_table(location: str) -> bool:
    """Return whether a location is a Parquet table rather than a folder of downloaded files."""
    return location.rstrip("/").endswith(".parquet")


def open_input(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the input table ``name`` from Parquet or from a folder of raw files."""
    if is_parquet_table(location) or name not in _FOLDER_READERS:
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(location)
    return _FOLDER_READERS[name](spark, location)


def import_folder(
    spark: SparkSession,
    name: str,
    folder: str,
    data_dir: str,
    crawl_no: int | None = None,
) -> None:
    """Import a folder of files as a new input table in ``data_dir``, or append it as a crawl if ``crawl_no`` is set."""
    if name not in _FOLDER_READERS or crawl_no is not None and name != "crawl_files":
        raise ValueError(
            f"folders give {', '.join(_FOLDER_READERS)}, and only crawl_files has crawls"
        )
    df = _FOLDER_READERS[name](spark, folder)
    if crawl_no is None:
        df.write.parquet(input_path(data_dir, name))
    else:
        df.withColumn("crawl_no", F.lit(crawl_no)).write.parquet(
            input_path(data_dir, name), mode="append"
        )
