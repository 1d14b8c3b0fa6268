"""Extract pages, fonts, text boxes and lines from PDF layout documents, ``(doc_id, resource_id, layout_xml)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.cells import as_number
from portalyard.functions.layout_xml import layout_pages
from portalyard.functions.sql import (
    to_columns,
    let,
    matches,
    with_column_evaluated_once,
)
from portalyard.functions.text import normalize_words
from portalyard.operators.catalog.envelopes import with_members
from portalyard.operators.joins import join_salted
from portalyard.session import limit_arrow_batch_size

# Boxes on the same line can have slightly different top coordinates because of fonts and rounding.
LINE_TOLERANCE = 3

# A Python worker holds a whole Arrow batch in memory, and Spark's default allows thousands of documents per batch.
BATCH_BYTES = 2 << 20

_PAGE_NUMBER = f"IF({matches('number', '[+-]?[0-9]+')}, try_cast(number AS INT), NULL) AS page_number"


def _cast_numeric_attributes(*attributes: str) -> list[str]:
    return [f"{as_number(f'`{name}`')} AS `{name}`" for name in attributes]


def parse_layouts(documents: DataFrame, with_boxes: bool = True) -> DataFrame:
    """Parse ``layout_xml`` into ``pages`` (null if malformed), producing the ``parsed`` input of the other operators.

    Lowers the session's Arrow batch size to :data:`BATCH_BYTES` to bound Python worker memory.
    """
    limit_arrow_batch_size(documents.sparkSession, BATCH_BYTES)
    pages_evaluated_once = F.explode(F.array(layout_pages("layout_xml", with_boxes)))
    return documents.withColumn("pages", pages_evaluated_once).drop("layout_xml")


def malformed_documents(parsed: DataFrame) -> DataFrame:
    """Return ``(doc_id, resource_id)`` for documents whose XML is null or malformed."""
    return parsed.filter("pages IS NULL").drop("pages")


def pdf_pages(parsed: DataFrame) -> DataFrame:
    """Return one row per page with its dimensions and position."""
    pages = parsed.selectExpr(
        "doc_id", "posexplode(pages) AS (page_pos, page)"
    ).selectExpr("doc_id", "page_pos", "page.*")
    return pages.selectExpr(
        "doc_id",
        "page_pos",
        _PAGE_NUMBER,
        *_cast_numeric_attributes("height", "width", "top", "left"),
        "position",
    )


def _children(parsed: DataFrame, kind: str, position: str) -> DataFrame:
    """Explode the fonts or boxes of all pages, adding a document-wide index and the page ``number``."""
    children_expr = f"flatten(transform(pages, page -> transform(page.{kind}, child -> struct(page.number AS number, child))))"
    exploded = parsed.selectExpr(
        "doc_id", f"posexplode({children_expr}) AS ({position}, item)"
    )
    return exploded.selectExpr("doc_id", position, "item.number", "item.child.*")


def pdf_fonts(parsed: DataFrame) -> DataFrame:
    """Return one row per font declaration."""
    fonts = _children(parsed, "fonts", "font_pos")
    return fonts.selectExpr(
        "doc_id",
        "font_pos",
        _PAGE_NUMBER,
        "id",
        *_cast_numeric_attributes("size"),
        "family",
        "color",
    )


def pdf_text_boxes(parsed: DataFrame) -> DataFrame:
    """Return one row per text box, preserving whitespace."""
    boxes = _children(parsed, "boxes", "box_pos")
    return boxes.selectExpr(
        "doc_id",
        "box_pos",
        _PAGE_NUMBER,
        *_cast_numeric_attributes("top", "left", "width", "height"),
        "font",
        "payload",
    )


def assign_line_numbers(parsed: DataFrame) -> DataFrame:
    """Return the boxes that have coordinates and non-blank text, adding ``line_no`` and ``font_size``."""
    pages_with_fonts = with_column_evaluated_once(
        parsed, "fonts", "flatten(pages.fonts)"
    ).selectExpr(
        "doc_id",
        "fonts.id AS font_ids",
        "fonts.size AS font_sizes",
        "posexplode(pages.boxes) AS (page_pos, boxes)",
    )
    boxes = pages_with_fonts.selectExpr(
        "*", "posexplode(boxes) AS (box_no, box)"
    ).selectExpr(
        "*",
        "box.*",
        "get(font_sizes, int(array_position(font_ids, box.font)) - 1) AS font_size",
    )
    valid_boxes = boxes.selectExpr(
        "doc_id",
        "page_pos",
        "box_no",
        *_cast_numeric_attributes("top", "left", "font_size"),
        "trim(payload) AS text",
        "bold",
    ).filter("top IS NOT NULL AND `left` IS NOT NULL AND text != ''")
    page_window = "OVER (PARTITION BY doc_id, page_pos ORDER BY top)"
    with_line_starts = valid_boxes.selectExpr(
        "*", f"top - lag(top) {page_window} > {LINE_TOLERANCE} AS starts_line"
    )
    return with_line_starts.selectExpr(
        "*", f"int(count_if(starts_line) {page_window}) AS line_no"
    ).drop("starts_line")


def pdf_lines(parsed: DataFrame) -> DataFrame:
    """Return one row per line, numbered in reading order within its page, with its text and largest font size."""
    sorted_boxes_expr = "sort_array(collect_list(struct(`left`, box_no, text)))"
    return (
        assign_line_numbers(parsed)
        .groupBy("doc_id", "page_pos", "line_no")
        .agg(
            *to_columns(
                "min(top) AS top",
                "int(count(*)) AS n_boxes",
                f"array_join({sorted_boxes_expr}.text, ' ') AS line_text",
                "max(font_size) AS font_size",
            )
        )
    )


def described_resources(
    documents: DataFrame, resources: DataFrame, *members: str
) -> DataFrame:
    """Return ``(doc_id, resource_id, members...)`` for each document that matches a stored resource."""
    resource_fields = with_members(resources, *members).select("resource_id", *members)
    return join_salted(
        documents.select("doc_id", "resource_id"),
        resource_fields,
        ["resource_id"],
        spread_by=["doc_id"],
    )


def pdf_field_mentions(documents: DataFrame, resources: DataFrame) -> DataFrame:
    """For each catalog column of a document's resource, count the boxes that mention it and find the first page."""

    def normalize_and_pad(text: str) -> str:
        return f"concat(' ', {normalize_words(text)}, ' ')"

    box_texts_expr = f"""flatten(transform(pages, (page, page_pos) ->
        transform(page.boxes, box -> struct(page_pos, {normalize_and_pad('box.payload')} AS words))))"""
    valid_documents = parse_layouts(documents.drop("resource_id")).filter(
        "pages IS NOT NULL"
    )
    boxes = with_column_evaluated_once(valid_documents, "boxes", box_texts_expr).drop(
        "pages"
    )
    mentions_expr = let(
        "phrase",
        normalize_and_pad("name"),
        "filter(boxes, box -> phrase != '  ' AND contains(box.words, phrase)).page_pos",
    )
    columns_expr = f"transform(columns_name, (name, index) -> struct(index + 1 AS field_number, name, {mentions_expr} AS pages))"
    joined = boxes.join(
        described_resources(documents, resources, "columns_name"), "doc_id"
    )
    return joined.selectExpr(
        "doc_id", "resource_id", f"inline({columns_expr})"
    ).selectExpr(
        "doc_id",
        "field_number",
        "resource_id",
        "name AS column_name",
        "size(pages) AS n_boxes",
        "get(pages, 0) AS first_page_pos",
    )
