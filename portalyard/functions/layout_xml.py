"""Parse the layout XML produced by PDF converters.

This is the only transformation that runs in Python. Spark's XML reader loses the order of text and ``<b>`` or ``<i>``
children, and its XPath functions fail the whole job on a single malformed document.
"""

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from portalyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Parsed pages use far more memory as Python objects than as XML, so limit how much XML is parsed at a time.
SLICE_CHARS = 1 << 19


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


_FONT = pa.struct(_string_fields("id", "size", "family", "color"))
_BOX = pa.struct(
    _string_fields("top", "left", "width", "height", "font", "payload", "bold")
)
_PAGE = pa.struct(
    {
        **_string_fields("number", "position", "top", "left", "height", "width"),
        "fonts": pa.list_(_FONT),
        "boxes": pa.list_(_BOX),
    }
)


def _box(element: ElementTree.Element) -> dict:
    bold = element.find("b")
    return {
        **element.attrib,
        "payload": "".join(element.itertext()),
        "bold": None if bold is None else bold.text,
    }


def _extract_pages(root: ElementTree.Element, with_boxes: bool) -> list[dict]:
    return [
        {
            **page.attrib,
            "fonts": [font.attrib for font in page.findall("fontspec")],
            "boxes": [_box(box) for box in page.findall("text")] if with_boxes else [],
        }
        for page in root.iter("page")
    ]


def _parse_pages(document: str, with_boxes: bool) -> list[dict] | None:
    try:
        return _extract_pages(ElementTree.fromstring(document), with_boxes)
    except ElementTree.ParseError:
        return None


def _iter_page_batches(document: str, with_boxes: bool) -> Iterator[pa.Array]:
    """Parse incrementally and yield the pages completed in each slice, freeing their elements once extracted."""
    parser = ElementTree.XMLPullParser(("start", "end"))
    page_depth = 0
    for start in range(0, len(document), SLICE_CHARS):
        parser.feed(document[start : start + SLICE_CHARS])
        if start + SLICE_CHARS >= len(document):
            parser.close()
        pages = []
        for event, element in parser.read_events():
            if element.tag == "page":
                page_depth += 1 if event == "start" else -1
                if page_depth == 0:
                    pages += _extract_pages(element, with_boxes)
                    element.clear()
        yield pa.array(pages, _PAGE)


def _parse_large_document(document: str, with_boxes: bool) -> pa.Array:
    try:
        pages = pa.concat_arrays(list(_iter_page_batches(document, with_boxes)))
    except ElementTree.ParseError:
        return pa.array([None], pa.list_(_PAGE))
    return pa.ListArray.from_arrays([0, len(pages)], pages)


def parsed_slices(documents: pa.Array, with_boxes: bool = True) -> Iterator[pa.Array]:
    """Yield each document's pages in input order, in batches of up to :data:`SLICE_CHARS` of XML or one document."""
    batch, n_chars = [], 0
    for document in (scalar.as_py() or "" for scalar in documents):
        if batch and n_chars + len(document) > SLICE_CHARS:
            yield pa.array(batch, pa.list_(_PAGE))
            batch, n_chars = [], 0
        if len(document) > SLICE_CHARS:
            yield _parse_large_document(document, with_boxes)
        else:
            batch.append(_parse_pages(document, with_boxes))
            n_chars += len(document)
    if batch:
        yield pa.array(batch, pa.list_(_PAGE))


def layout_pages(xml: str, with_boxes: bool = True) -> Column:
    """Parse a document into pages with their fonts and text boxes, or null if it is malformed. No DTD is loaded.

    Attributes remain strings. A box's ``payload`` is its full text, and ``bold`` is the text of its first bold span.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_PAGE)))
    def parse_layout(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pages
            for documents in batches
            for pages in parsed_slices(documents, with_boxes)
        )

    return parse_layout(xml)
