"""Spatial relationships between datasets: convex hull footprints and point-in-polygon joins of rows to areas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.geometry import as_geometry
from portalyard.functions.sql import to_columns, literal, with_column_evaluated_once
from portalyard.operators.containment import covered_positions
from portalyard.operators.datasets.places import extract_coordinates
from portalyard.operators.datasets.records import (
    body_records,
    discover_datasets,
    join_by_path,
    with_fields,
)
from portalyard.operators.hulls import convex_hulls
from portalyard.operators.joins import join_lookup
from portalyard.sources.scratch import materialize

_ROW = ["path", "record_no"]
_POSITION = ["lon", "lat"]
_POLYGON_PREFIX_PATTERN = literal(r"(?i)\A\s*+(?:MULTI)?POLYGON\s*+(?:ZM?|M)?\s*+\(")
_SHAPE_KEY_EXPR = "unhex(sha2(outline, 256)) AS shape"


def dataset_footprints(records: DataFrame) -> DataFrame:
    """Compute the footprint of each dataset that has rows with coordinates.

    Returns ``(path, n_rows, n_corners, footprint, n_other_rows, n_other_datasets)``. The footprint is the convex hull
    of those ``n_rows``, as WKT. The last two columns count the rows it covers from other datasets, on any portal, and
    the datasets they belong to. Identical footprints are deduplicated before the spatial join.
    """
    points = extract_coordinates(records)
    point_counts = materialize(
        points.groupBy("path", *_POSITION).agg(*to_columns("count(*) AS n"))
    )
    hulls = convex_hulls(point_counts.withColumnRenamed("path", "group"))
    footprints = materialize(
        hulls.selectExpr("group AS path", "n_corners", "outline", _SHAPE_KEY_EXPR)
    )

    covered = materialize(covered_positions(point_counts, _distinct_shapes(footprints)))
    per_dataset = (
        join_lookup(point_counts, covered, _POSITION, spread_by=["path"])
        .groupBy("shape", "path")
        .sum("n")
    )
    per_shape = per_dataset.groupBy("shape").agg(
        *to_columns("sum(`sum(n)`) AS n_inside", "count(*) AS n_datasets")
    )
    with_row_counts = footprints.join(
        point_counts.groupBy("path").agg(*to_columns("sum(n) AS n_rows")), "path"
    )
    overlap_exprs = (
        "n_inside - n_rows AS n_other_rows",
        "n_datasets - 1 AS n_other_datasets",
    )
    footprint_stats = join_lookup(
        with_row_counts, materialize(per_shape), ["shape"], spread_by=["path"]
    )
    return footprint_stats.selectExpr(
        "path", "n_rows", "n_corners", "outline AS footprint", *overlap_exprs
    )


def area_cells(records: DataFrame) -> DataFrame:
    """Return ``(path, record_no, cid, outline, is_readable)`` for each data cell with a WKT polygon prefix."""
    candidates = body_records(records).filter("record_text ILIKE '%polygon%'")
    rows = with_fields(
        join_by_path(candidates, discover_datasets(records).select("path", "n_columns"))
    )
    cells = rows.selectExpr(
        *_ROW, "posexplode(slice(fields, 1, n_columns)) AS (cid, outline)"
    )
    areas = cells.filter(f"outline RLIKE {_POLYGON_PREFIX_PATTERN}").distinct()
    return areas.selectExpr("*", f"{as_geometry('outline')} IS NOT NULL AS is_readable")


def rows_in_areas(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each row that has coordinates to every area that covers it, excluding self-matches.

    Returns ``(path, record_no, area_path, area_record_no, area_cid)``. ``areas`` is the materialized output of
    :func:`area_cells`, or a subset of it.
    """
    points = materialize(extract_coordinates(records))
    polygons = areas.selectExpr("*", _SHAPE_KEY_EXPR)
    covered = materialize(covered_positions(points, _distinct_shapes(polygons)))
    row_shapes = materialize(
        join_lookup(points, covered, _POSITION, spread_by=_ROW).drop(*_POSITION)
    )
    area_lookup = materialize(
        polygons.selectExpr(
            "shape", *(f"{name} AS area_{name}" for name in (*_ROW, "cid"))
        )
    )
    matches = join_lookup(row_shapes, area_lookup, ["shape"], spread_by=_ROW).drop(
        "shape"
    )
    return matches.filter("path != area_path OR record_no != area_record_no")


def _distinct_shapes(polygons: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        polygons.select("shape", "outline").distinct(),
        "geometry",
        as_geometry("outline"),
    )
