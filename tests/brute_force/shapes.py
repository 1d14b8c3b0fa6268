"""Convex hulls (gift wrapping) and point-in-polygon tests (winding number) in exact fixed-point arithmetic."""

from decimal import Decimal
from itertools import pairwise


def to_fixed_point(position):
    return tuple(round(degrees * 1e7) for degrees in position)


def _cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0])


def is_on_segment(a, b, point):
    return min(a, b) <= point <= max(a, b) and _cross_product(a, b, point) == 0


def _ring_contains(ring, point):
    """Return whether the winding number, the signed count of edges passing below the point, is nonzero."""
    spanning_edges = (
        (a, b)
        for a, b in pairwise(ring)
        if min(a[0], b[0]) <= point[0] < max(a[0], b[0])
    )
    return (
        sum(
            1 if a < b else -1
            for a, b in spanning_edges
            if _cross_product(min(a, b), max(a, b), point) > 0
        )
        != 0
    )


def polygon_covers(rings, point):
    """Return whether the point is inside or on the boundary of a polygon, given as its exterior ring and holes."""
    on_boundary = any(
        is_on_segment(a, b, point) for ring in rings for a, b in pairwise(ring)
    )
    return (
        on_boundary
        or _ring_contains(rings[0], point)
        and not any(_ring_contains(hole, point) for hole in rings[1:])
    )


def convex_hull(points):
    vertices = [min(points)]
    while True:
        current = candidate = vertices[-1]
        for point in points:
            if _cross_product(current, candidate, point) < 0 or is_on_segment(
                current, point, candidate
            ):
                candidate = point
        if candidate == vertices[0]:
            return vertices
        vertices.append(candidate)


def format_wkt_path(points):
    return f"({', '.join(' '.join(f'{Decimal(coord) / 10**7:f}' for coord in point) for point in points)})"


def outline(vertices):
    if len(vertices) > 2:
        return f"POLYGON ({format_wkt_path(vertices + vertices[:1])})"
    return f"{'LINESTRING' if vertices[1:] else 'POINT'} {format_wkt_path(vertices)}"
