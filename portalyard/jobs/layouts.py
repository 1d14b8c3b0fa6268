"""Extract TSV tables and code lists from PDF layout documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from portalyard.operators.documents.code_lists import check_code_lists, decode_datasets
from portalyard.operators.documents.layouts import (
    malformed_documents,
    parse_layouts,
    pdf_fonts,
    pdf_pages,
    pdf_text_boxes,
)
from portalyard.session import run_concurrently
from portalyard.sources.scratch import materialize
from portalyard.sources.store import Store

LAYOUT_TABLES = {"pages": pdf_pages, "fonts": pdf_fonts, "boxes": pdf_text_boxes}


def extract_layouts(
    documents: DataFrame, out: str, tables: Sequence[str] = tuple(LAYOUT_TABLES)
) -> Store:
    """Parse each document once, write the selected tables as TSV, and list malformed documents in ``quarantine``."""
    store = Store(documents.sparkSession, out)
    parsed = materialize(parse_layouts(documents, with_boxes="boxes" in tables))
    run_concurrently(
        store.spark,
        partial(store.write, "quarantine", malformed_documents(parsed)),
        *(
            partial(store.write, name, LAYOUT_TABLES[name](parsed), as_tsv=True)
            for name in tables
        ),
    )
    store.commit()
    return store


def write_code_lists(documents: DataFrame, records: DataFrame, out: str) -> Store:
    """Write code lists, validated against the datasets, to ``codes``, and malformed documents to ``quarantine``."""
    store = Store(documents.sparkSession, out)
    parsed = materialize(parse_layouts(documents))
    store.replace_all(
        codes=check_code_lists(parsed, records), quarantine=malformed_documents(parsed)
    )
    store.commit()
    return store


def write_decoded_rows(documents: DataFrame, records: DataFrame, out: str) -> Store:
    """Run :func:`write_code_lists`, then write all data rows to ``decoded`` with codes replaced by their meanings."""
    store = write_code_lists(documents, records, out)
    store.write("decoded", decode_datasets(store.read("codes"), records))
    store.commit()
    return store
