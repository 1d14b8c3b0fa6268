"""Raw input tables, stored as ``<name>.parquet`` (a file or a folder) in a single data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_SCHEMAS = {
    "domain_lists": "list_id bigint, body string",
    "crawl_files": "path string, crawl_no int, mtime bigint, content binary",
    "stored_resources": "resource_id string, domain string, envelope string",
    "resource_changes": (
        "change_id bigint, resource_id string, domain string, change_type string, changed_at timestamp_ltz,"
        " envelope string"
    ),
    "dataset_records": "path string, record_no bigint, record_text string",
    "layout_docs": "doc_id bigint, resource_id string, layout_xml string",
    "codebook_docs": "doc_id bigint, resource_id string, layout_xml string",
    "dataset_editions": "path string, edition_no int, record_no bigint, record_text string",
    "notebooks": "notebook_id bigint, body string",
    "schema_routes": "domain string, schema_name string",
    "search_requests": "request_id bigint, query_text string, excluded_text string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files as they arrive."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder unless the path is a glob pattern, which can also match a single file.
    return reader.parquet(input_path(data_dir, f"{{{name}}}"))


def repartition_small_scan(
    df: DataFrame, *key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. No-op if it has enough partitions.

    If ``df`` is more than a plain scan, pass the ``scan`` it is derived from.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key)
        if (df if scan is None else scan).rdd.getNumPartitions() < parallelism
        else df
    )
