"""Slice-by-slice parsing of documents with very many pages."""

import tracemalloc

import pyarrow as pa
import pytest

from portalyard.functions import layout_xml
from portalyard.jobs.layouts import write_decoded_rows
from portalyard.operators.documents import dictionaries, layouts
from tests.comparing import assert_rows
from tests.odd_rows import records

N_PAGES = 300

# Synthetic documents; the last five are intentionally malformed.
EDGE_CASE_DOCUMENTS = [
    '<?xml version="1.0" encoding="ISO-8859-1"?><x><page><text top="1">é <b>😀</b> &amp;\r\n</text></page><page/></x>',
    '<page number="1"><text>a<page number="2"><text>b</text></page>c</text><fontspec id="0"/></page>',
    '<!DOCTYPE x [<!ENTITY e "<page/>">]><x><y>&e;</y><page number="2"><fontspec id="1" size="9"/></page></x>',
    "<x/>",
    "<x><no/><pages/><here/></x>",
    "<x><page/><page><text>cut off</text></page>",
    "<x><page/></x><x><page/></x>",
    '<!DOCTYPE x SYSTEM "absent.dtd"><x><page><text>&unknown;</text></page><page/></x>',
    "",
    None,
]


@pytest.fixture
def long_document(table, monkeypatch):
    """Return a factory for documents of blank pages with the given lines on the last page.

    The parser is patched to raise MemoryError if its peak memory exceeds three times the XML size.
    """
    parsed_slices = layout_xml.parsed_slices

    def parse_with_memory_limit(documents, with_boxes):
        # Warm up first so that modules imported by the first call do not count towards the peak.
        list(parsed_slices(pa.array(["<x/>"]), with_boxes))
        tracemalloc.start()
        try:
            slices = list(parsed_slices(documents, with_boxes))
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        if peak_bytes > 3 * documents.nbytes:
            raise MemoryError(f"{peak_bytes} bytes for {documents.nbytes} of XML")
        return slices

    def make_document(*lines):
        blank_page = (
            "<page>"
            + '<text top="10" left="20" width="30" height="12" font="0"/>' * 50
            + "</page>"
        )
        boxes = "".join(
            f'<text top="{20 * row}" left="{200 * column}">{text}</text>'
            for row, line in enumerate(lines)
            for column, text in enumerate(line)
        )
        return table(
            "layout_docs",
            [(1, "aaaa-0001", f"<x>{blank_page * N_PAGES}<page>{boxes}</page></x>")],
        )

    monkeypatch.setattr(layout_xml, "SLICE_CHARS", 10_000)
    monkeypatch.setattr(layout_xml, "parsed_slices", parse_with_memory_limit)
    return make_document


@pytest.mark.parametrize("with_boxes", [True, False])
@pytest.mark.parametrize("slice_chars", [1, 7, 30])
def test_sliced_parsing_matches_whole_document_parsing(
    monkeypatch, slice_chars, with_boxes
):
    documents = pa.array(2 * EDGE_CASE_DOCUMENTS)
    (unsliced,) = layout_xml.parsed_slices(documents, with_boxes)
    assert unsliced.value_lengths().to_pylist() == 2 * [2, 2, 2, 0, 0, *[None] * 5]
    monkeypatch.setattr(layout_xml, "SLICE_CHARS", slice_chars)
    assert (
        pa.concat_arrays(
            list(layout_xml.parsed_slices(documents, with_boxes))
        ).to_pylist()
        == unsliced.to_pylist()
    )


def test_reads_long_dictionary_entries_within_memory_limit(long_document, table):
    entries = dictionaries.dictionary_tables(
        long_document(["ward (Text): The ward"]), table("stored_resources", [])
    )
    assert_rows(
        entries.select("page_pos", "field", "meaning"), [(N_PAGES, "ward", "The ward")]
    )


def test_reads_long_dictionary_codes_within_memory_limit(
    long_document, table, tmp_path
):
    records_df = table("dataset_records", records("p/aaaa-0001.csv", "state", "O", "C"))
    store = write_decoded_rows(
        long_document(["O", "Open"], ["C", "Closed"]), records_df, str(tmp_path)
    )
    assert_rows(
        store.read("decoded").selectExpr("decoded_values[0]"), [("Open",), ("Closed",)]
    )


def test_rebuilds_long_document_lines_within_memory_limit(long_document):
    lines = layouts.pdf_lines(layouts.parse_layouts(long_document(["two", "words"])))
    assert_rows(lines.select("page_pos", "line_text"), [(N_PAGES, "two words")])


def test_detects_long_document_without_text_within_memory_limit(long_document, table):
    unreadable = dictionaries.unreadable_documents(
        long_document(), table("stored_resources", [])
    )
    assert_rows(unreadable.select("doc_id", "reason"), [(1, "no_text")])
