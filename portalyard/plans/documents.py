"""Queries over notebook links and PDF data dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalyard.jobs.harvest import write_download_manifest, write_linked_dataset_report
from portalyard.jobs.layouts import (
    extract_layouts,
    write_code_lists,
    write_decoded_rows,
)
from portalyard.operators.documents import blocks, dictionaries, layouts, notebooks
from portalyard.sources.inputs import read_input, repartition_small_scan
from portalyard.sources.scratch import new_scratch_folder

HOME_PORTAL = "data.velmarrow.example"


def _read_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_input(spark, data_dir, "notebooks"), "notebook_id"
    )


def _read_resource_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return notebooks.linked_resource_ids(_read_notebooks(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_input(spark, data_dir, "layout_docs"), "doc_id")


def _read_stored_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_resources")


def _extract_layout_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return extract_layouts(
        _read_documents(spark, data_dir), new_scratch_folder(spark, "layouts"), [table]
    ).read(table)


def notebook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each notebook's first cell."""
    return notebooks.notebook_cells(_read_notebooks(spark, data_dir))


def markdown_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links in each notebook's first cell, with their target resource ids."""
    return notebooks.markdown_links(_read_notebooks(spark, data_dir))


def notebook_download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with one CSV download request per resource id linked from the notebooks."""
    store = write_download_manifest(
        _read_notebooks(spark, data_dir),
        HOME_PORTAL,
        new_scratch_folder(spark, "manifest"),
    )
    return store.read("manifest")


def notebook_resource_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the names and field names of the home portal resources that each notebook links to."""
    return notebooks.lookup_resources(
        _read_resource_links(spark, data_dir),
        _read_stored_resources(spark, data_dir),
        HOME_PORTAL,
    )


def notebook_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each link points to a deleted resource, an unknown resource or the wrong portal."""
    changes = read_input(spark, data_dir, "resource_changes")
    return notebooks.audit_links(
        _read_resource_links(spark, data_dir),
        _read_stored_resources(spark, data_dir),
        changes,
    )


def notebook_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which linked datasets are missing, and cell type consistency for the rest."""
    records = read_input(spark, data_dir, "dataset_records")
    store = write_linked_dataset_report(
        _read_notebooks(spark, data_dir), records, new_scratch_folder(spark, "report")
    )
    return store.read("report")


def pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's geometry to TSV and read it back."""
    return _extract_layout_table(spark, data_dir, "pages")


def pdf_fonts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the font declarations to TSV and read them back."""
    return _extract_layout_table(spark, data_dir, "fonts")


def pdf_text_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text boxes and their positions to TSV and read them back."""
    return _extract_layout_table(spark, data_dir, "boxes")


def pdf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's lines in reading order, with their font size."""
    return layouts.pdf_lines(layouts.parse_layouts(_read_documents(spark, data_dir)))


def pdf_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's text blocks in reading order, without interleaving adjacent columns."""
    return blocks.pdf_blocks(layouts.parse_layouts(_read_documents(spark, data_dir)))


def pdf_field_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each data dictionary mentions its resource's columns, and which columns it omits."""
    return layouts.pdf_field_mentions(
        _read_documents(spark, data_dir), _read_stored_resources(spark, data_dir)
    )


def pdf_dictionary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the field, type and description of each data dictionary entry, with its matching catalog column."""
    return dictionaries.dictionary_tables(
        _read_documents(spark, data_dir), _read_stored_resources(spark, data_dir)
    )


def unreadable_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionaries with no extractable entries, along with the reason."""
    return dictionaries.unreadable_documents(
        _read_documents(spark, data_dir), _read_stored_resources(spark, data_dir)
    )


def _read_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    layout_docs, codebook_docs = (
        read_input(spark, data_dir, source).withColumn(
            "doc_id", F.struct(F.lit(source).alias("source"), "doc_id")
        )
        for source in ("layout_docs", "codebook_docs")
    )
    return repartition_small_scan(layout_docs.union(codebook_docs), "doc_id")


def pdf_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all data dictionary code lists, and report used, unused and undocumented codes in the datasets."""
    records = read_input(spark, data_dir, "dataset_records")
    store = write_code_lists(
        _read_all_documents(spark, data_dir),
        records,
        new_scratch_folder(spark, "codes"),
    )
    return store.read("codes").selectExpr("doc_id.*", "* EXCEPT (doc_id)")


def decoded_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data rows with codes replaced by their labels from the data dictionaries."""
    records = read_input(spark, data_dir, "dataset_records")
    return write_decoded_rows(
        _read_all_documents(spark, data_dir),
        records,
        new_scratch_folder(spark, "codes"),
    ).read("decoded")


def filled_column_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog columns with empty descriptions backfilled from the data dictionaries."""
    return dictionaries.fill_descriptions(
        _read_stored_resources(spark, data_dir), pdf_dictionary_tables(spark, data_dir)
    )
