"""Approximate Jaccard similarity join, using MinHash signatures and LSH banding (Broder, 1997).

Each set is scanned once. All later steps operate on fixed-size signatures, regardless of how large the sets are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.operators.joins import join_lookup, join_salted, apply_bloom_filter
from portalyard.sources.scratch import materialize

# A pair shares at least one band with probability 99.98% at similarity 0.6, and under 0.7% at similarity 0.1.
BANDS, HASHES_PER_BAND = 64, 4

_SETS_PER_TASK = 256


def find_similar_sets(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Return ``(probe, target, jaccard)`` for the pairs of sets with an estimated similarity of at least ``min_jaccard``.

    ``members`` holds ``(set_id, size, value)`` rows. The estimate has a standard error of at most 0.032. Each pair is
    returned once, with the smaller ID as ``probe``.
    """
    hashed = members.selectExpr("set_id", "size", "xxhash64(value) AS hash")
    min_hashes = ", ".join(
        f"min(xxhash64(hash, {seed}))" for seed in range(BANDS * HASHES_PER_BAND)
    )
    signatures = materialize(
        hashed.groupBy("set_id", "size").agg(
            *to_columns(f"array({min_hashes}) AS signature")
        )
    )

    band_hash = (
        f"xxhash64(slice(signature, band * {HASHES_PER_BAND} + 1, {HASHES_PER_BAND}))"
    )
    bucket_expr = (
        f"explode(transform(sequence(0, {BANDS - 1}), band -> {band_hash})) AS bucket"
    )
    bands = signatures.selectExpr("set_id", "size", bucket_expr)
    shared_buckets = materialize(bands.groupBy("bucket").count().filter("count > 1"))
    probes, targets = (
        apply_bloom_filter(bands, shared_buckets, "bucket").selectExpr(
            "bucket", f"set_id AS {side}", f"size AS {side}_size"
        )
        for side in ("probe", "target")
    )
    collisions = join_salted(
        probes,
        targets,
        ["bucket"],
        spread_by=["probe"],
        rows_per_salt=_SETS_PER_TASK,
        key_counts=shared_buckets,
    )
    sizes_match = f"least(probe_size, target_size) >= {min_jaccard}D * greatest(probe_size, target_size)"
    candidates = materialize(
        collisions.filter(f"probe < target AND {sizes_match}")
        .select("probe", "target")
        .distinct()
    )

    with_signatures = candidates
    for side in ("probe", "target"):
        side_signatures = apply_bloom_filter(
            signatures.selectExpr(f"set_id AS {side}", f"signature AS of_{side}"),
            candidates,
            side,
        )
        with_signatures = join_lookup(
            with_signatures,
            materialize(side_signatures),
            [side],
            spread_by=["probe", "target"],
        )
    n_equal_hashes = (
        "size(array_remove(zip_with(of_probe, of_target, (a, b) -> a = b), false))"
    )
    estimates = with_column_evaluated_once(
        with_signatures, "jaccard", f"{n_equal_hashes} / {BANDS * HASHES_PER_BAND}"
    )
    return estimates.filter(f"jaccard >= {min_jaccard}").select(
        "probe", "target", "jaccard"
    )
