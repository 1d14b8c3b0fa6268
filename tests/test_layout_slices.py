"""Tests for parsing a large batch of layouts with bounded memory."""

import tracemalloc

import pyarrow as pa

from portalyard.functions import layout_xml


def test_batch_is_parsed_in_order_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(layout_xml, "SLICE_CHARS", 10_000)
    boxes = '<text top="10" left="20">word</text>' * 50
    documents = pa.array(
        [
            f'<x><page number="{n}">{boxes}</page></x>' if n % 7 else None
            for n in range(1000)
        ]
    )
    tracemalloc.start()
    try:
        slices = layout_xml.parsed_slices(documents)
        page_numbers = [
            pages[0]["number"].as_py() if pages.is_valid else None
            for chunk in slices
            for pages in chunk
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert page_numbers == [str(n) if n % 7 else None for n in range(1000)]
    assert peak_bytes < documents.nbytes
