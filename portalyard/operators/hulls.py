"""Compute the convex hull of each group of points, for groups of any size.

The hull of the partial hulls' vertices equals the hull of all points, so each task first computes partial hulls for its
partition and only their vertices are shuffled. Points are streamed in sorted order through the monotone chain
algorithm (Andrew, 1979), which keeps only the current hull in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from portalyard.functions.geometry import in_steps, outline_text
from portalyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HULLS_PER_BATCH = 1024

_Point = tuple[int, int]


def convex_hulls(points: DataFrame) -> DataFrame:
    """Return ``(group, n_corners, outline)`` for ``(group, lon, lat)`` points, ignoring out-of-range coordinates.

    The outline is well-known text (WKT). It runs anticlockwise from the westernmost vertex (southernmost on a tie), and
    degenerates to a line or a point if the hull has no area.
    """
    valid_points = points.where("abs(lon) <= 180 AND abs(lat) <= 90")
    scaled_points = valid_points.selectExpr(
        "group", f"{in_steps('lon')} AS x", f"{in_steps('lat')} AS y"
    )
    partial_vertices = _compute_partition_hulls(scaled_points).selectExpr(
        "group", "inline(corners)"
    )
    hulls = _compute_partition_hulls(partial_vertices.repartition("group"))
    return hulls.selectExpr(
        "group", "size(corners) AS n_corners", f"{outline_text('corners')} AS outline"
    )


def _compute_partition_hulls(points: DataFrame) -> DataFrame:
    schema = points.selectExpr(
        "group", "array(struct(x, y)) AS corners"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_group_hulls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*_drop_interior_points(batch).to_pydict().values())
        )
        groups = groupby(rows, itemgetter(0))
        hulls = (
            {"group": group, "corners": _hull_vertices(row[1:] for row in group_rows)}
            for group, group_rows in groups
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(hulls, _HULLS_PER_BATCH)
        )

    return points.sortWithinPartitions("group", "x", "y").mapInArrow(
        compute_group_hulls, schema
    )


def _drop_interior_points(points: pa.RecordBatch) -> pa.RecordBatch:
    """Drop sorted points whose group has a higher and a lower point on both sides. This usually removes nearly all."""

    def is_running_extreme(group_ids: np.ndarray, y_values: np.ndarray) -> np.ndarray:
        offset_values = (group_ids << 32) + np.stack([y_values, -y_values])
        return (offset_values == np.maximum.accumulate(offset_values, axis=1)).any(
            axis=0
        )

    group_ids = (
        points["group"].dictionary_encode("encode").indices.to_numpy().astype(np.int64)
    )
    y_values = points["y"].to_numpy()
    return points.filter(
        is_running_extreme(group_ids, y_values)
        | is_running_extreme(-group_ids[::-1], y_values[::-1])[::-1]
    )


def _hull_vertices(points: Iterable[_Point]) -> list[_Point]:
    lower: list[_Point] = []
    upper: list[_Point] = []
    for point in points:
        for chain, direction in ((lower, 1), (upper, -1)):
            while (
                len(chain) > 1 and direction * _cross_product(*chain[-2:], point) <= 0
            ):
                chain.pop()
            chain.append(point)
    return list(dict.fromkeys(lower + upper[::-1]))


def _cross_product(origin: _Point, a: _Point, b: _Point) -> int:
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (b[0] - origin[0]) * (
        a[1] - origin[1]
    )
