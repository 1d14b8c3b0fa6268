"""Segment pages into text blocks in reading order, using recursive XY-cuts (Nagy and Seth, 1984).

Each page is split recursively at its widest whitespace gap, so side-by-side columns are read one after the other.
Pages are segmented in the partition that parses them, without a shuffle. Only box coordinates are sent to Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.cells import as_number
from portalyard.functions.sql import with_column_evaluated_once
from portalyard.operators.documents.layouts import LINE_TOLERANCE
from portalyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_GAP = 20

_PAGES_PER_BATCH = 64
_BLOCKS_TYPE = pa.list_(pa.list_(pa.list_(pa.int32())))


class Box(NamedTuple):
    """A bounding box and its index within the page."""

    top: float
    left: float
    bottom: float
    right: float
    number: int


def _find_gaps(boxes: list[Box]) -> Iterator[tuple[float, list[Box], int]]:
    """Yield ``(gap size, sorted boxes, split index)`` for each candidate cut, horizontal cuts first."""
    for start, end in ((0, 2), (1, 3)):
        sorted_boxes = sorted(boxes, key=lambda box: box[start])
        running_max = accumulate((box[end] for box in sorted_boxes), max)
        yield from (
            (box[start] - edge, sorted_boxes, split_index)
            for split_index, (box, edge) in enumerate(
                zip(sorted_boxes[1:], running_max), 1
            )
        )


def xy_cut(boxes: Sequence[Box], min_gap: float = MIN_GAP) -> Iterator[list[Box]]:
    """Split boxes into blocks at gaps of at least ``min_gap``, yielding the upper or left side of each cut first."""
    stack = [list(boxes)] if boxes else []
    while stack:
        block = stack.pop()
        if widest_gap := max(
            (gap for gap in _find_gaps(block) if gap[0] >= min_gap),
            key=lambda gap: gap[0],
            default=None,
        ):
            _, sorted_boxes, split_index = widest_gap
            stack += [sorted_boxes[split_index:], sorted_boxes[:split_index]]
        else:
            yield block


def _group_into_lines(block: list[Box]) -> list[list[int]]:
    lines: list[list[Box]] = []
    for box in sorted(block):
        if not lines or box.top - lines[-1][-1].top > LINE_TOLERANCE:
            lines.append([])
        lines[-1].append(box)
    return [
        [number for _, number in sorted((box.left, box.number) for box in line)]
        for line in lines
    ]


def pdf_blocks(parsed: DataFrame, min_gap: float = MIN_GAP) -> DataFrame:
    """Return ``(doc_id, page_pos, block_no, box_positions, block_text)``, skipping boxes without coordinates or text.

    Boxes are grouped into lines within each block. A missing, negative or non-numeric width or height is treated as 0.
    """

    def segment_pages(pages: pa.Array) -> pa.Array:
        page_boxes = (
            [Box(**box, number=number) for number, box in enumerate(page.as_py())]
            for page in pages
        )
        blocks = (
            [_group_into_lines(block) for block in xy_cut(page, min_gap)]
            for page in page_boxes
        )
        return pa.concat_arrays(
            [
                pa.array(batch, _BLOCKS_TYPE)
                for batch in batched(blocks, _PAGES_PER_BATCH)
            ]
        )

    top, left, height, width = (
        as_number(f"box.`{name}`") for name in ("top", "left", "height", "width")
    )
    bottom_right = f"{top} + greatest({height}, 0) AS bottom, {left} + greatest({width}, 0) AS right"
    box_struct = f"""struct(
        struct({top} AS top, {left} AS left, {bottom_right}) AS edges,
        firsts[page_pos] + number AS position,
        trim(box.payload) AS text)"""
    is_valid_box = "box.edges.top + box.edges.left IS NOT NULL AND box.text != ''"
    page_offsets = "aggregate(pages.boxes, array(0), (ends, own) -> array_append(ends, element_at(ends, -1) + size(own)))"
    with_offsets = with_column_evaluated_once(parsed, "firsts", page_offsets)
    pages = with_offsets.selectExpr(
        "doc_id", "firsts", "posexplode(pages) AS (page_pos, page)"
    )
    valid_boxes = f"filter(transform(page.boxes, (box, number) -> {box_struct}), box -> {is_valid_box})"
    with_boxes = with_column_evaluated_once(pages, "boxes", valid_boxes)
    line_texts = (
        "transform(lines, line -> array_join(transform(line, n -> boxes[n].text), ' '))"
    )
    blocks = F.posexplode(
        F.arrow_udf(segment_pages, "array<array<array<int>>>")("boxes.edges")
    ).alias("block_no", "lines")
    return with_boxes.select("doc_id", "page_pos", "boxes", blocks).selectExpr(
        "doc_id",
        "page_pos",
        "block_no",
        "transform(flatten(lines), n -> boxes[n].position) AS box_positions",
        f"array_join({line_texts}, '\\n') AS block_text",
    )
