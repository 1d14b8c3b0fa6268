"""Point-in-polygon spatial join, run as two equi-joins in the JVM and exact for shapes of any size and complexity.

1. Each shape is indexed in a multi-level grid at a cell size matching its extent, so a state takes no more cells than
   a parcel. Each point probes one cell per level in use and keeps the shapes whose bounding box contains it.
2. Each shape's edges are bucketed into horizontal *bands*. A point joins only the edges in its own band, in blocks of
   bounded size, and is covered if it lies on an edge or has an odd number of edges to its east (ray casting).

Positions are deduplicated before testing. Either side of a join is broadcast only if its measured size is small;
otherwise skewed cells and bands are spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.geometry import edges_of, in_steps, n_crossings, touches
from portalyard.functions.sql import to_columns
from portalyard.operators.joins import join_lookup
from portalyard.sources.scratch import materialize

BAND_EDGES = 16

_BANDS_PER_BLOCK = 32
_CELL_KEY = ["level", "cell_x", "cell_y"]


def covered_positions(
    points: DataFrame, shapes: DataFrame, edges_per_band: int = BAND_EDGES
) -> DataFrame:
    """Return ``(lon, lat, shape)`` for each distinct position in ``points`` and each shape that covers it.

    ``shapes`` has a unique key ``shape`` and a ``geometry`` built by :func:`~portalyard.functions.geometry.as_geometry`.
    Boundaries, including those of holes, are part of the shape. Null shapes and out-of-range coordinates are ignored.
    """
    edges = shapes.selectExpr(
        "shape", f"posexplode({edges_of('geometry')}) AS (edge_no, edge)"
    )
    edges = materialize(edges.select("shape", "edge_no", "edge.*"))
    boxes = materialize(_bounding_boxes(edges, edges_per_band))
    positions = (
        points.select("lon", "lat")
        .filter("abs(lon) <= 180 AND abs(lat) <= 90")
        .distinct()
    )
    scaled_points = positions.selectExpr(
        "*", f"{in_steps('lon')} AS x", f"{in_steps('lat')} AS y"
    )

    candidates = materialize(
        _join_bounding_boxes(scaled_points, boxes).selectExpr(
            *scaled_points.columns, "shape", f"{_band_index_expr('y')} AS band"
        )
    )
    blocks = materialize(_edge_blocks(edges, boxes, edges_per_band * _BANDS_PER_BLOCK))
    joined = join_lookup(
        candidates, blocks, ["shape", "band"], spread_by=["lon", "lat"]
    )
    is_covered = f"bool_or({touches('edges', 'x', 'y')}) OR sum({n_crossings('edges', 'x', 'y')}) % 2 = 1"
    coverage = joined.groupBy("lon", "lat", "shape").agg(
        F.expr(f"{is_covered} AS is_covered")
    )
    return coverage.filter("is_covered").drop("is_covered")


def _band_index_expr(y: str) -> str:
    return f"({y} - min_y) DIV band_height"


def _bounding_boxes(edges: DataFrame, edges_per_band: int) -> DataFrame:
    """Compute each shape's bounding box, ``band_height`` and the grid ``level`` at which it is at most five cells across.

    The band height is at least the shape's average edge height, so even in a zigzag an edge spans only a few bands.
    """
    bound_funcs = (("min", "least"), ("max", "greatest"))
    bound_exprs = (
        f"{agg_func}({row_func}({axis}1, {axis}2)) AS {agg_func}_{axis}"
        for axis in "xy"
        for agg_func, row_func in bound_funcs
    )
    shape_stats = edges.groupBy("shape").agg(
        *to_columns(*bound_exprs, "count(*) AS n_edges", "avg(abs(y2 - y1)) AS rise")
    )
    return shape_stats.selectExpr(
        "* EXCEPT (n_edges, rise)",
        "2 * int(log2(greatest(max_x - min_x, max_y - min_y, 1)) / 2) AS level",
        f"ceil(greatest((max_y - min_y) * {edges_per_band:d} / n_edges, rise, 1)) AS band_height",
    )


def _join_bounding_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point to the bounding boxes that contain it. Cells are ``2 ** level`` wide, and there are 16 levels."""
    levels = [level for (level,) in boxes.select("level").distinct().collect()]
    box_cells, point_cells = boxes, points.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    )
    for axis in "xy":
        cell_range_expr = f"explode(sequence(shiftright(min_{axis}, level), shiftright(max_{axis}, level)))"
        box_cells = box_cells.withColumn(f"cell_{axis}", F.expr(cell_range_expr))
        point_cells = point_cells.withColumn(
            f"cell_{axis}", F.expr(f"shiftright({axis}, level)")
        )
    box_cells, point_cells = (
        df.withColumn("cell", F.array(*_CELL_KEY)).drop(*_CELL_KEY)
        for df in (box_cells, point_cells)
    )
    joined = join_lookup(
        point_cells, box_cells, ["cell"], spread_by=["lon", "lat"], prefilter=True
    )
    return joined.filter("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")


def _edge_blocks(edges: DataFrame, boxes: DataFrame, edges_per_block: int) -> DataFrame:
    """Return ``(shape, band, edges)`` with the edges that overlap each band, at most ``edges_per_block`` per row."""
    with_band_height = join_lookup(
        edges,
        boxes.select("shape", "min_y", "band_height"),
        ["shape"],
        spread_by=["edge_no"],
    )
    banded = with_band_height.selectExpr(
        "*",
        f"explode(sequence({_band_index_expr('y1')}, {_band_index_expr('y2')})) AS band",
    )
    grouped = banded.groupBy(
        *to_columns("shape", "band", f"edge_no DIV {edges_per_block:d}")
    )
    blocks = grouped.agg(
        F.expr("collect_list(struct(x1, y1, x2, y2, encloses)) AS edges")
    )
    return blocks.select("shape", "band", "edges")
