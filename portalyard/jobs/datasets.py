"""Jobs that process downloaded datasets. ``records`` come from a table or from :func:`read_records` on a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.paths import dataset_id
from portalyard.functions.sql import to_columns
from portalyard.operators.datasets.cleaning import propose_cell_repairs
from portalyard.operators.datasets.combining import dataset_union
from portalyard.operators.datasets.patching import (
    MIN_AGREEING_PROPOSALS,
    resolve_repairs,
    apply_repairs,
    with_usage_counts,
)
from portalyard.operators.datasets.profiling import profile_datasets
from portalyard.operators.datasets.records import (
    BLOCK_ID_EXPR,
    LEADING_COLUMNS,
    data_rows,
    malformed_records,
    tsv_lines,
)
from portalyard.operators.datasets.repairs import propose_key_repairs
from portalyard.session import run_concurrently
from portalyard.sources.files import write_lines
from portalyard.sources.store import Store

RECORDS_PER_EXPORT_FILE = 100_000


def write_rows(records: DataFrame, out: str) -> Store:
    """Write the cells of all datasets to ``rows`` and malformed records to ``quarantine``."""
    store = Store(records.sparkSession, out)
    store.replace_all(rows=data_rows(records), quarantine=malformed_records(records))
    store.commit()
    return store


def write_profile(records: DataFrame, out: str, limit: int = LEADING_COLUMNS) -> Store:
    """Write the cell types of the first ``limit`` columns to ``profile`` and malformed records to ``quarantine``."""
    store = Store(records.sparkSession, out)
    store.replace_all(
        profile=profile_datasets(records, limit), quarantine=malformed_records(records)
    )
    store.commit()
    return store


def clean_datasets(
    records: DataFrame, out: str, min_agreeing: int = MIN_AGREEING_PROPOSALS
) -> Store:
    """Write all ``records`` with safe cell and key repairs applied, and log each proposal's outcome to ``audit``.

    All proposals are computed from the original values. The audit table keeps those values so repairs can be reverted.
    """
    store = Store(records.sparkSession, out)
    proposal_tasks = (
        lambda: propose_cell_repairs(records),
        lambda: with_usage_counts(propose_key_repairs(records), records),
    )
    proposals = run_concurrently(store.spark, *proposal_tasks)
    audit = store.replace("audit", resolve_repairs(*proposals, min_agreeing))
    store.write("records", apply_repairs(records, audit))
    store.commit()
    return store


def export_tsv(
    records: DataFrame, out: str, records_per_file: int = RECORDS_PER_EXPORT_FILE
) -> Store:
    """Export every dataset as TSV with a header, preserving record order.

    Files are written under ``properties["export_folder"]``. Large datasets are split into parts, each with the header.
    ``files`` maps each output file to its source ``path`` and ``part``, and ``lines`` holds the same text as a table.
    """
    store = Store(records.sparkSession, out)
    lines = store.replace("lines", tsv_lines(records)).selectExpr(
        "*", f"record_no DIV {records_per_file:d} AS part"
    )
    file_expr = f"concat({dataset_id('path')}, '-', md5(path), format_string('/part-%019d.tsv', part)) AS file"
    parts = lines.select("path", "part").distinct()
    repeated_headers = (
        lines.filter("record_no = 0")
        .drop("part")
        .join(parts.filter("part > 0"), "path")
    )
    folder = store.spare_folder("_exports", "export")
    written_files = write_lines(
        lines.unionByName(repeated_headers).selectExpr(
            file_expr, "record_no AS line_no", "line"
        ),
        folder,
    )
    store.write(
        "files", parts.selectExpr("*", file_expr).join(written_files, "file", "right")
    )
    store.properties["export_folder"] = folder
    store.commit()
    return store


def write_series(records: DataFrame, out: str) -> Store:
    """Union the editions of each table and write them to ``series``, clustered by ``series_path``."""
    store = Store(records.sparkSession, out)
    partitioned = dataset_union(records).repartition(
        *to_columns("series_path", "path", BLOCK_ID_EXPR)
    )
    store.write(
        "series", partitioned.sortWithinPartitions("series_path", "path", "record_no")
    )
    store.commit()
    return store
