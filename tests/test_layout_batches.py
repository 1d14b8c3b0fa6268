"""Tests for the size limit on Arrow batches of XML sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from portalyard.jobs.layouts import extract_layouts, write_decoded_rows
from portalyard.operators.documents import dictionaries, layouts
from tests.comparing import assert_rows
from tests.odd_rows import records
from tests.sessions import with_settings

DOC_IDS = range(24)


@pytest.fixture
def documents(spark, monkeypatch):
    """Yield a factory for 6 MB of documents in one partition, with the parser patched to fail on batches over 3 MB."""
    original_layout_pages = layouts.layout_pages

    @F.arrow_udf("string")
    def check_batch_size(xml: pa.Array) -> pa.Array:
        if xml.nbytes > 3_000_000:
            raise MemoryError(f"a batch of {xml.nbytes} bytes")
        return xml

    def make_documents(*lines):
        boxes = "".join(
            f'<text top="{20 * row}" left="{200 * column}">{text}</text>'
            for row, line in enumerate(lines)
            for column, text in enumerate(line)
        )
        xml_expr = f"concat('<pdf2xml><page>{boxes}</page>', space(250000), '</pdf2xml>') AS layout_xml"
        resource_id_expr = "format_string('aaaa-%04d', id) AS resource_id"
        return spark.range(0, len(DOC_IDS), 1, 1).selectExpr(
            "id AS doc_id", resource_id_expr, xml_expr
        )

    monkeypatch.setattr(
        layouts,
        "layout_pages",
        lambda xml, boxes: original_layout_pages(check_batch_size(xml), boxes),
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        yield make_documents


def test_text_boxes_are_extracted_in_small_batches(documents, tmp_path):
    boxes_df = extract_layouts(documents(["word"]), str(tmp_path), ["boxes"]).read(
        "boxes"
    )
    assert_rows(boxes_df.select("doc_id", "payload"), [(n, "word") for n in DOC_IDS])


def test_lower_session_batch_limit_is_preserved(spark, table):
    with with_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64k"}):
        layouts.parse_layouts(table("layout_docs", []))
        assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64k"


def test_dictionary_tables_are_read_in_small_batches(documents, table):
    entries_df = dictionaries.dictionary_tables(
        documents(["ward (Text): The ward"]), table("stored_resources", [])
    )
    assert_rows(
        entries_df.select("doc_id", "field", "meaning"),
        [(n, "ward", "The ward") for n in DOC_IDS],
    )


def test_code_lists_for_decoding_are_read_in_small_batches(documents, table, tmp_path):
    records_df = table("dataset_records", records("p/aaaa-0001.csv", "state", "O", "C"))
    store = write_decoded_rows(
        documents(["O", "Open"], ["C", "Closed"]), records_df, str(tmp_path)
    )
    assert_rows(
        store.read("decoded").selectExpr("decoded_values[0]"), [("Open",), ("Closed",)]
    )


def test_lines_are_reconstructed_in_small_batches(documents):
    lines_df = layouts.pdf_lines(layouts.parse_layouts(documents(["two", "words"])))
    assert_rows(
        lines_df.select("doc_id", "line_text"), [(n, "two words") for n in DOC_IDS]
    )


def test_unreadable_documents_are_detected_in_small_batches(documents, table):
    unreadable_df = dictionaries.unreadable_documents(
        documents(), table("stored_resources", [])
    )
    assert_rows(
        unreadable_df.select("doc_id", "reason"), [(n, "no_text") for n in DOC_IDS]
    )
