"""Great-circle distance join that avoids enumerating all point pairs in dense areas.

Points are assigned to a 3D Cartesian grid, which has no discontinuity at the poles or the antimeridian. Points with
the same group and coordinates are aggregated into one weighted *site*. Each cell's sites are sorted in Z-order and
split into *blocks* of bounded size, so a dense cell yields many compact blocks. Block pairs are classified using only
their bounding boxes:

* Pairs entirely outside the radius are pruned.
* Pairs entirely within the radius are counted from per-block totals.
* Only pairs that straddle the radius, or may contain a site's nearest neighbour, need site-to-site distances.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalyard.functions.sql import to_columns
from portalyard.operators.joins import join_salted
from portalyard.operators.ordering import number_rows
from portalyard.session import register_pickle_by_value
from portalyard.sources.scratch import materialize

register_pickle_by_value(__name__)

EARTH_RADIUS_M = 6_371_000
SITES_PER_BLOCK = 512

_AXES = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}
_SITE_KEY = ["group", "lon", "lat"]
_CELL_TO_RADIUS_RATIO = 4
_CURVE_BITS = 12
_ROUNDING_TOLERANCE_M = 1e-3


def neighbours_within(
    points: DataFrame, radius_m: int, block_sites: int = SITES_PER_BLOCK
) -> DataFrame:
    """Add ``n_near``, the number of points from other groups within ``radius_m`` of each point.

    ``points`` must be materialized and have non-null ``(group, id, lon, lat)`` columns.
    ``near_group``, ``near_id`` and ``distance_m`` describe the nearest neighbour, or are null if none is in range.
    Ties go to the lowest ``(group, id)``. Great-circle distances are rounded to whole metres before comparison.
    """
    chord_radius = (
        2
        * EARTH_RADIUS_M
        * math.sin(min(math.pi, (radius_m + 0.5) / EARTH_RADIUS_M) / 2)
    )
    sites = materialize(
        points.groupBy(*_SITE_KEY).agg(
            *to_columns("min(id) AS id", "count(*) AS weight")
        )
    )
    blocks = _build_spatial_blocks(
        sites, chord_radius * _CELL_TO_RADIUS_RATIO, block_sites
    )
    blocks = materialize(
        blocks.withColumn("spacing", _nearest_neighbour_bound(radius_m))
    )
    pairs = materialize(_candidate_block_pairs(blocks, chord_radius))
    partial_results = _measured(
        pairs.filter("is_measured"), blocks, radius_m
    ).unionByName(
        _count_fully_in_range(pairs.filter("NOT is_measured"), blocks),
        allowMissingColumns=True,
    )
    neighbours = partial_results.groupBy(*_SITE_KEY).agg(
        *to_columns("sum(n_near) AS n_near", "min(nearest) AS nearest")
    )
    site_counts = sites.withColumnRenamed("weight", "count")
    return join_salted(
        points, neighbours, _SITE_KEY, "left", spread_by=["id"], key_counts=site_counts
    ).selectExpr(
        *points.columns,
        "coalesce(n_near, 0) AS n_near",
        "nearest.group AS near_group",
        "nearest.id AS near_id",
        "nearest.distance_m",
    )


def _build_spatial_blocks(sites: DataFrame, side: float, block_sites: int) -> DataFrame:
    """Return each ``block`` with its grid ``cell``, ``sites`` and bounding ``box`` over coordinates and groups."""
    sites_xyz = sites.selectExpr(
        "*", *(f"{EARTH_RADIUS_M} * {expr} AS {axis}" for axis, expr in _AXES.items())
    )
    quantized_coords = [
        f"floor({axis} / {side!r}D * {1 << _CURVE_BITS})" for axis in _AXES
    ]
    bits = ((coord, bit) for bit in range(_CURVE_BITS) for coord in quantized_coords)
    z_order = " + ".join(
        f"shiftleft(bigint(getbit({coord}, {bit})), {shift})"
        for shift, (coord, bit) in enumerate(bits)
    )
    cell_fields = ", ".join(f"floor({axis} / {side!r}D) AS {axis}" for axis in _AXES)
    indexed_sites = sites_xyz.selectExpr(
        "*", f"struct({cell_fields}) AS cell", f"{z_order} AS curve"
    )
    ordered_sites = number_rows(indexed_sites, ["curve", *_SITE_KEY], ["cell"])
    box_fields = ", ".join(
        f"{agg}({name}) AS {agg}_{name}"
        for name in (*_AXES, "group")
        for agg in ("min", "max")
    )
    return (
        ordered_sites.groupBy(*to_columns("cell", f"i DIV {block_sites:d}"))
        .agg(
            F.expr(f"struct({box_fields}) AS box"),
            F.collect_list(F.struct(*sites_xyz.columns)).alias("sites"),
        )
        .selectExpr("monotonically_increasing_id() AS block", "cell", "box", "sites")
    )


def _nearest_neighbour_bound(radius_m: int) -> Column:
    """Return the maximum distance from a site to its nearest neighbour from another group in the same block.

    The result is null if any site in the block has no such neighbour within ``radius_m``.
    """

    def compute_bound(sites: pa.StructArray) -> int | None:
        neighbours = _compute_neighbours(sites, sites, radius_m)
        return (
            pc.max(neighbours["nearest"].field("distance_m")).as_py()
            if len(neighbours) == len(sites)
            else None
        )

    def compute_bounds(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_bound(sites.values) if sites.is_valid else None
                for sites in blocks
            ],
            pa.int32(),
        )

    return F.arrow_udf(compute_bounds, "int")(
        F.expr("IF(box.min_group < box.max_group, sites, NULL)")
    )


def _candidate_block_pairs(blocks: DataFrame, chord_radius: float) -> DataFrame:
    """Return ``(block, other, is_measured)`` for pairs that may have sites of different groups within ``chord_radius``."""
    side = chord_radius * _CELL_TO_RADIUS_RATIO
    padded_radius = chord_radius + _ROUNDING_TOLERANCE_M
    other_blocks = blocks.selectExpr("block AS other", "box AS other_box")
    for axis in _AXES:
        bounds = (
            f"other_box.min_{axis} - {padded_radius!r}D",
            f"other_box.max_{axis} + {padded_radius!r}D",
        )
        other_blocks = other_blocks.withColumn(
            axis,
            F.explode(F.sequence(*(F.floor(F.expr(bound) / side) for bound in bounds))),
        )
    other_blocks = other_blocks.select(
        "other", "other_box", F.struct(*_AXES).alias("cell")
    )

    gaps = (
        f"greatest(0, box.min_{a} - other_box.max_{a}, other_box.min_{a} - box.max_{a})"
        for a in _AXES
    )
    spans = (
        f"greatest(box.max_{a} - other_box.min_{a}, other_box.max_{a} - box.min_{a})"
        for a in _AXES
    )
    min_dist, max_dist = (
        f"sqrt({' + '.join(f'pow({length}, 2)' for length in lengths)})"
        for lengths in (gaps, spans)
    )
    is_single_group = "least(box.min_group, other_box.min_group) = greatest(box.max_group, other_box.max_group)"
    # If every site in this block has a site from a different group in the other block, the maximum distance
    # between their boxes is an upper bound on the nearest-neighbour distance.
    covers_all_sites = """other_box.min_group < other_box.max_group
        OR other_box.min_group NOT BETWEEN box.min_group AND box.max_group"""
    candidates = materialize(
        join_salted(
            blocks.drop("sites"),
            other_blocks,
            ["cell"],
            spread_by=["block"],
            rows_per_salt=64,
        )
        .filter(f"{min_dist} <= {padded_radius!r}D AND NOT {is_single_group}")
        .selectExpr("*", f"{min_dist} AS least", f"{max_dist} AS greatest")
        .selectExpr(
            "block",
            "other",
            "least",
            "greatest",
            f"least(IF({covers_all_sites}, greatest, NULL), spacing) AS bound",
        )
    )
    # Pad the bound by one metre, since distances that differ by less than that can tie after rounding.
    nearest_bound = (
        f"min(coalesce(bound + 1, {padded_radius!r}D)) OVER (PARTITION BY block)"
    )
    straddles_radius = f"greatest > {chord_radius - _ROUNDING_TOLERANCE_M!r}D"
    return candidates.selectExpr(
        "block",
        "other",
        f"{straddles_radius} OR least <= {nearest_bound} AS is_measured",
    )


def _compute_neighbours(
    sites: pa.StructArray, candidates: pa.StructArray, radius_m: int
) -> pa.RecordBatch:
    candidates = candidates.take(
        pc.sort_indices(candidates, [("group", "ascending"), ("id", "ascending")])
    )
    deltas = (
        sites.field(axis).to_numpy()[:, None] - candidates.field(axis).to_numpy()
        for axis in _AXES
    )
    half_chords = np.sqrt(sum(delta * delta for delta in deltas)) / (2 * EARTH_RADIUS_M)
    distances_m = np.floor(
        2 * EARTH_RADIUS_M * np.arcsin(np.minimum(half_chords, 1)) + 0.5
    ).astype(np.int32)
    group_codes = (
        pa.concat_arrays([sites.field("group"), candidates.field("group")])
        .dictionary_encode()
        .indices.to_numpy()
    )
    distances_m[group_codes[: len(sites), None] == group_codes[len(sites) :]] = (
        radius_m + 1
    )

    n_near = (distances_m <= radius_m) @ candidates.field("weight").to_numpy()
    nearest_sites = candidates.take(distances_m.argmin(axis=1))
    nearest = {
        "distance_m": distances_m.min(axis=1),
        "group": nearest_sites.field("group"),
        "id": nearest_sites.field("id"),
    }
    result_columns = {
        "n_near": n_near,
        "nearest": pa.record_batch(nearest).to_struct_array(),
    }
    return pa.record_batch(
        {name: sites.field(name) for name in _SITE_KEY} | result_columns
    ).filter(n_near > 0)


def _measured(pairs: DataFrame, blocks: DataFrame, radius_m: int) -> DataFrame:
    """Compute ``n_near`` and ``nearest`` for each site in ``block`` from its distances to each ``other`` block's sites."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_pairs = zip(batch["sites"], batch["others"])
            yield pa.concat_batches(
                [
                    _compute_neighbours(sites.values, others.values, radius_m)
                    for sites, others in block_pairs
                ]
            )

    sites_by_block = blocks.select("block", "sites")
    block_pairs = join_salted(
        pairs, sites_by_block, ["block"], spread_by=["other"], rows_per_salt=64
    )
    other_blocks = sites_by_block.toDF("other", "others")
    pair_counts = pairs.groupBy("other").count()
    block_pairs = join_salted(
        block_pairs,
        other_blocks,
        ["other"],
        spread_by=["block"],
        rows_per_salt=64,
        key_counts=pair_counts,
    )
    nearest_expr = "struct(0 AS distance_m, group, id) AS nearest"
    output_template = sites_by_block.selectExpr("inline(sites)").selectExpr(
        *_SITE_KEY, "0L AS n_near", nearest_expr
    )
    return block_pairs.select("sites", "others").mapInArrow(
        process_batches, output_template.schema.toNullable()
    )


def _count_fully_in_range(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute ``n_near`` for each site in ``block`` as the total weight of its ``other`` blocks, excluding its own group."""
    sites = blocks.selectExpr("block", "inline(sites)")
    weights = sites.groupBy(F.col("block").alias("other"), "group").agg(
        F.sum("weight").alias("weight")
    )
    group_totals = (
        join_salted(pairs, weights, ["other"], spread_by=["block"])
        .groupBy("block", "group")
        .sum("weight")
    )
    block_totals = (
        group_totals.groupBy("block").sum("sum(weight)").toDF("block", "total")
    )
    site_totals = sites.join(block_totals, "block").join(
        group_totals.toDF("block", "group", "own"), ["block", "group"], "left"
    )
    return site_totals.selectExpr(*_SITE_KEY, "total - coalesce(own, 0) AS n_near")
