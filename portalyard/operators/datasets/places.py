"""Extract coordinates from dataset rows and find nearby rows in other datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.cells import as_number, as_point
from portalyard.functions.sql import literals, with_column_evaluated_once
from portalyard.operators.datasets.records import (
    body_records,
    discover_datasets,
    join_by_path,
    with_fields,
)
from portalyard.operators.spatial import SITES_PER_BLOCK, neighbours_within
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize

# The labels of columns that hold coordinates in degrees.
LONGITUDE_LABELS = ("lon", "longitude", "easting")
LATITUDE_LABELS = ("lat", "latitude", "northing")


def extract_coordinates(records: DataFrame) -> DataFrame:
    """Return ``(path, record_no, lon, lat)`` for each data row with valid coordinates.

    Uses the row's first ``POINT (lon lat)`` value, falling back to its first longitude and latitude columns.
    """
    cid_exprs = (
        f"int(array_position(transform(labels, label -> label IN ({literals(labels)})), true)) - 1 AS {name}_cid"
        for name, labels in (("lon", LONGITUDE_LABELS), ("lat", LATITUDE_LABELS))
    )
    joined = join_by_path(
        body_records(records),
        discover_datasets(records).selectExpr("path", "n_columns", *cid_exprs),
    )
    candidates = joined.filter(
        "least(lon_cid, lat_cid) >= 0 OR contains(record_text, 'POINT (')"
    )
    points = f"array_compact(transform(slice(fields, 1, n_columns), field -> {as_point('trim(field)')}))"
    coordinates = ", ".join(
        f"{as_number(f'trim(get(fields, {name}_cid))')} AS {name}"
        for name in ("lon", "lat")
    )
    rows = with_fields(
        repartition_small_scan(candidates, "path", "record_no", scan=records)
    )
    located = with_column_evaluated_once(
        rows, "place", f"coalesce(get({points}, 0), struct({coordinates}))"
    )
    return (
        located.select("path", "record_no", "place.*")
        .filter("abs(lon) <= 180 AND abs(lat) <= 90")
        .distinct()
    )


def find_nearby_rows(
    records: DataFrame, radius_m: int = 1000, block_sites: int = SITES_PER_BLOCK
) -> DataFrame:
    """Extend :func:`extract_coordinates` with the count of other datasets' rows within a radius and the nearest one."""
    points = materialize(extract_coordinates(records)).withColumnsRenamed(
        {"path": "group", "record_no": "id"}
    )
    column_mapping = {
        "group": "path",
        "id": "record_no",
        "near_group": "near_path",
        "near_id": "near_record_no",
    }
    return neighbours_within(points, radius_m, block_sites).withColumnsRenamed(
        column_mapping
    )
