"""Exact set overlap join that avoids comparing all pairs.

A set that requires ``n`` shared elements must still share one after any ``n - 1`` of its elements are removed (prefix
filtering; Chaudhuri, Ganti and Kaushik, 2006). Each probe therefore defers its most frequent elements, generates
candidates from the rarer ones only, and looks up the deferred elements just for those candidates.

This shuffles the elements several times. When sets are only compared within a scope, a scope that fits in a single
task is shuffled just once, and its overlaps are counted within that partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.sql import to_columns
from portalyard.operators.joins import join_lookup, join_salted
from portalyard.sources.scratch import materialize

# Deferring all but one of the required elements would also be exact, but would turn chance matches into candidates.
_DEFERRED_SHARE = 0.9
_PROBES_PER_TASK = 256
_MEMBERS_PER_TASK = 1_000_000
_LISTS_PER_TASK = 16
_MEMBERS_PER_SPLIT = 100_000

# A scope within both limits is processed in a single task. Their product bounds the scope's number of element matches.
SMALL_SCOPE_MEMBERS = 400_000
SMALL_SCOPE_SETS = 1_000
_SCOPE_MEMBERS_PER_TASK = 400_000

# Elements with more members than this, estimated from a 1-in-``_SAMPLE_MODULUS`` sample, are salted across tasks.
COMMON_MEMBERS = 10_000
_SAMPLE_MODULUS = 256
_MAX_FREQUENT_ELEMENTS = 10_000

_SIZED_PAIR_COLUMNS = ["probe", "probe_size", "needed", "target", "target_size"]
_PAIR_COLUMNS = [*_SIZED_PAIR_COLUMNS, "n_deferred"]


def overlap_join(
    members: DataFrame,
    element: Sequence[str],
    sizes_match: str = "true",
    together: Sequence[str] = (),
) -> DataFrame:
    """Return every pair of a probe set and a different target set whose overlap meets the probe's ``needed`` threshold.

    ``members`` has one row per set and element: the ``element`` columns, ``set_id``, ``size``, ``needed`` (null unless
    the set is a probe), ``is_target`` and the element's ``weight`` in the set. ``sizes_match`` is an additional SQL
    predicate on each pair. Returns ``(probe, probe_size, target, target_size, n_shared, shared_weight)``.

    ``together`` optionally names a subset of the ``element`` columns that partitions the members into groups small
    enough for one task. This keeps each set's rows adjacent, which greatly reduces the shuffle size.
    """
    probes, targets = probes_and_targets(members, element, together)
    prefix_overlaps = _aggregate_overlap(
        find_prefix_matches(probes, targets, element, sizes_match)
    )
    candidates = materialize(prefix_overlaps.filter("n_shared + n_deferred >= needed"))

    deferred = probes.filter("deferred").select("probe", *element, "weight")
    deferred_lookups = join_lookup(
        deferred, candidates.select(*_PAIR_COLUMNS), ["probe"], spread_by=element
    )
    deferred_overlaps = _aggregate_overlap(
        deferred_lookups.join(targets, ["target", *element], "semi")
    )
    sums = to_columns(
        "sum(n_shared) AS n_shared", "sum(shared_weight) AS shared_weight"
    )
    pairs = candidates.unionByName(deferred_overlaps).groupBy(*_PAIR_COLUMNS).agg(*sums)
    return pairs.filter("n_shared >= needed").drop("needed", "n_deferred")


def scoped_overlap_join(
    sets: DataFrame, lists: DataFrame, key: Sequence[str], sizes_match: str = "true"
) -> DataFrame:
    """Run :func:`overlap_join` within each ``scope``, on sets whose values are stored in arrays.

    ``sets`` is a materialized table of ``scope``, the ``key`` columns, ``set_id``, ``size``, ``needed`` and
    ``is_target``. ``lists`` has ``scope``, the ``key`` columns, ``part`` and the parallel arrays ``items`` (strings)
    and ``weights``. Null items and lists with no matching set are ignored.
    """
    aggregates = to_columns(
        "min(set_id) AS scope_no", "count(*) AS n_sets", "sum(size) AS n_members"
    )
    scopes = materialize(sets.groupBy("scope").agg(*aggregates))
    is_small = f"n_members <= {SMALL_SCOPE_MEMBERS} AND n_sets <= {SMALL_SCOPE_SETS}"
    n_buckets = f"ceil(n_members / {_MEMBERS_PER_SPLIT}) AS n_shares"
    large_scopes = scopes.filter(f"NOT ({is_small})").selectExpr(
        "scope", "scope_no", n_buckets
    )

    set_metadata = sets.selectExpr(
        "scope", *key, "struct(set_id, size, needed, is_target) AS facts"
    )
    combined = _serialize_items(lists.drop("part")).unionByName(
        set_metadata, allowMissingColumns=True
    )
    n_members = (
        scopes.filter(is_small).selectExpr("coalesce(sum(n_members), 0)").first()[0]
    )
    n_partitions = max(
        sets.sparkSession.sparkContext.defaultParallelism,
        n_members // _SCOPE_MEMBERS_PER_TASK,
    )
    small_scope_rows = join_lookup(
        combined, large_scopes.select("scope"), ["scope"], "anti", spread_by=key
    ).repartition(n_partitions, "scope")

    # Each large scope is keyed by a numeric ID, and its values are hashed into buckets, each co-located in one task.
    large_scope_sets = join_lookup(sets, large_scopes, ["scope"], spread_by=["set_id"])
    bucket_expr = "int(pmod(xxhash64(value), n_shares)) AS share"
    together = ["scope_no", "share"]
    bucketed_members = explode_set_members(large_scope_sets, lists, key).selectExpr(
        "set_id",
        "size",
        "needed",
        "is_target",
        "value",
        "weight",
        "scope_no",
        bucket_expr,
    )
    large_scope_pairs = overlap_join(
        bucketed_members, ["value", *together], sizes_match, together
    )
    return large_scope_pairs.unionByName(
        _find_pairs_within_partitions(small_scope_rows, key, sizes_match)
    )


def explode_set_members(
    sets: DataFrame, lists: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per set and list item, with its ``value`` and ``weight``; see :func:`scoped_overlap_join`."""
    # Join before exploding, so that the key is shuffled once per list rather than once per value.
    joined = join_lookup(
        lists.drop("scope"),
        sets,
        key,
        spread_by=["part"],
        rows_per_salt=_LISTS_PER_TASK,
    )
    return _explode_lists(joined, *sets.columns)


def _explode_lists(lists: DataFrame, *passthrough_cols: str) -> DataFrame:
    return lists.selectExpr(
        *passthrough_cols, "inline(arrays_zip(items, weights)) AS (value, weight)"
    ).filter("value IS NOT NULL")


def _serialize_items(lists: DataFrame) -> DataFrame:
    """Serialize each list's items into a delimited string, which is much smaller to shuffle than an array.

    The items are never unescaped, because they are only compared for equality. A single ``%`` encodes null.
    """
    escaped = "transform(items, item -> replace(replace(item, '%', '%p'), ';', '%s'))"
    return lists.filter("size(items) > 0").withColumn(
        "items", F.expr(f"array_join({escaped}, ';', '%')")
    )


def _find_pairs_within_partitions(
    rows: DataFrame, key: Sequence[str], sizes_match: str
) -> DataFrame:
    """Find overlapping pairs from serialized lists and set metadata (``facts``).

    ``rows`` is already partitioned by scope, so no further shuffle is needed.
    """
    metadata_expr = (
        f"first(facts, true) OVER (PARTITION BY scope, {', '.join(key)}) AS own"
    )
    lists = (
        rows.selectExpr("*", metadata_expr)
        .filter("own IS NOT NULL")
        .withColumn("items", F.split("items", ";"))
    )
    members = _explode_lists(lists, "scope", "own.*").filter("value != '%'")
    target_struct = "IF(is_target, struct(set_id AS target, size AS target_size), NULL)"
    # The hash is only there to speed up the sort, since values often share a prefix.
    targets_expr = f"collect_list({target_struct}) OVER (PARTITION BY xxhash64(value, scope), value, scope) AS targets"
    probes = members.selectExpr("*", targets_expr).filter("needed IS NOT NULL")
    matches = probes.selectExpr(
        "scope",
        "set_id AS probe",
        "size AS probe_size",
        "needed",
        "weight",
        "inline(targets)",
    )
    pairs = _aggregate_overlap(
        matches.filter(f"probe != target AND {sizes_match}"),
        ["scope", *_SIZED_PAIR_COLUMNS],
    )
    return pairs.filter("n_shared >= needed").drop("scope", "needed")


def _filter_shared_members(
    members: DataFrame, element: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Return the members whose element occurs in multiple sets, including a target, with its frequency ``tier``.

    The members are shuffled once. Tiers do not affect which pairs are found, so an estimated count is used for the
    most frequent elements, which have too many members to count in a single task.
    """
    # Hashes are cheaper to count than strings. A collision only overestimates an element's frequency, which is harmless.
    members = materialize(members)
    element_hash = f"xxhash64({', '.join(element)}) AS element_hash"
    hashed = members.selectExpr("*", element_hash)
    sample = hashed.filter(
        f"pmod(xxhash64(element_hash, set_id), {_SAMPLE_MODULUS}) = 0"
    ).groupBy("element_hash")
    counts = sample.agg(
        *to_columns(
            f"{_SAMPLE_MODULUS} * count(*) AS n_sets",
            f"{_SAMPLE_MODULUS} * count_if(is_target) + 1 AS estimate",
        )
    )
    hot_keys = (
        counts.filter(f"n_sets > {COMMON_MEMBERS}")
        .orderBy(F.desc("n_sets"), "element_hash")
        .limit(_MAX_FREQUENT_ELEMENTS)
    )
    salt = f"int(coalesce(pmod(xxhash64(set_id), ceil(n_sets / {COMMON_MEMBERS})), 0)) AS salt"
    salted = hashed.join(F.broadcast(hot_keys), "element_hash", "left").selectExpr(
        *members.columns, "estimate", salt
    )

    partition_cols = [*(together or element), "salt"]
    n_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism,
        members.count() // _MEMBERS_PER_TASK,
    )
    window = f"OVER (PARTITION BY element_hash, {', '.join(partition_cols)})"
    n_targets = f"coalesce(estimate, IF(count(*) {window} > 1, count_if(is_target) {window}, 0)) AS n_targets"
    with_counts = (
        salted.repartition(n_partitions, *partition_cols)
        .selectExpr("*", element_hash)
        .selectExpr("*", n_targets)
    )
    tier = "int(log2(n_targets)) * 64 + int(pmod(element_hash, 64)) AS tier"
    shared_members = with_counts.filter("n_targets > 0").selectExpr(
        *members.columns, tier
    )
    return materialize(shared_members.sortWithinPartitions(*together, "set_id"))


def probes_and_targets(
    members: DataFrame, element: Sequence[str], together: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and target rows for shared elements, flagging each probe's most frequent ones as ``deferred``.

    Elements are deferred in tiers of similar frequency. The number of tiers per set is bounded, so even a very large
    set is never sorted in a single task. Probes with too few shared elements to match any set are dropped.
    """
    shared_members = _filter_shared_members(members, element, together)
    probes = shared_members.filter("needed IS NOT NULL").selectExpr(
        *element, "set_id AS probe", "size AS probe_size", "needed", "weight", "tier"
    )
    is_deferred = f"n_from_tier <= {_DEFERRED_SHARE} * needed"
    cutoffs = (
        probes.groupBy("probe", "needed", "tier")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY probe ORDER BY tier DESC) AS n_from_tier",
        )
        .groupBy("probe")
        .agg(
            *to_columns(
                f"min(IF({is_deferred}, tier, NULL)) AS first_deferred_tier",
                f"max(IF({is_deferred}, n_from_tier, 0)) AS n_deferred",
                "any(n_from_tier >= needed) AS has_enough",
            )
        )
    )
    with_cutoffs = join_lookup(
        probes, materialize(cutoffs.filter("has_enough")), ["probe"], spread_by=element
    )
    return (
        with_cutoffs.selectExpr(
            *probes.columns,
            "n_deferred",
            "coalesce(tier >= first_deferred_tier, false) AS deferred",
        ),
        shared_members.filter("is_target").selectExpr(
            *element, "set_id AS target", "size AS target_size"
        ),
    )


def find_prefix_matches(
    probes: DataFrame, targets: DataFrame, element: Sequence[str], sizes_match: str
) -> DataFrame:
    """Join each probe's non-deferred elements to the other target sets that contain them and satisfy ``sizes_match``."""
    prefixes = probes.filter("NOT deferred")
    matches = join_salted(
        prefixes, targets, element, spread_by=["probe"], rows_per_salt=_PROBES_PER_TASK
    )
    return matches.filter(f"probe != target AND {sizes_match}")


def _aggregate_overlap(
    matches: DataFrame, pair_cols: Sequence[str] = _PAIR_COLUMNS
) -> DataFrame:
    return matches.groupBy(*pair_cols).agg(
        *to_columns("count(*) AS n_shared", "sum(weight) AS shared_weight")
    )
