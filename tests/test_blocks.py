"""Tests for memory usage when segmenting a large batch of pages into blocks."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from portalyard.operators.documents.blocks import pdf_blocks
from portalyard.operators.documents.layouts import parse_layouts


def test_udf_does_not_materialize_all_boxes_in_a_batch_at_once(table, monkeypatch):
    parsed = parse_layouts(table("layout_docs", []))
    captured_funcs = []
    original_arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, return_type: captured_funcs.append(func)
        or original_arrow_udf(func, return_type),
    )
    pdf_blocks(parsed)
    page = [
        {"top": 50.0 * n, "left": 0.0, "bottom": 50.0 * n + 9, "right": 9.0}
        for n in range(4)
    ]
    pages = pa.array([page] * 5000)
    tracemalloc.start()
    try:
        blocks = captured_funcs[0](pages)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert blocks.to_pylist() == [[[[n]] for n in range(4)]] * 5000
    assert peak_bytes < 2 * pages.nbytes
