"""Discover relationships between datasets from their column values: overlaps, foreign keys and join paths.

Columns with identical content are deduplicated into one *value set* before comparison. Duplicate datasets therefore
add no comparison cost until set pairs are expanded to column pairs, and the join graph skips that expansion entirely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from portalyard.functions.paths import extract_portal
from portalyard.functions.sql import to_columns, set_fingerprint
from portalyard.operators.datasets.profiling import join_column_metrics, with_row_count
from portalyard.operators.datasets.records import packed_value_counts
from portalyard.operators.graph import connected_components, shortest_paths
from portalyard.operators.joins import join_lookup, join_salted
from portalyard.operators.minhash import find_similar_sets
from portalyard.operators.ordering import first_per_key
from portalyard.operators.overlap import explode_set_members, scoped_overlap_join
from portalyard.sources.scratch import materialize

# Number of columns per salt bucket when expanding set pairs to column pairs.
_COLUMNS_PER_TASK = 500

_COLUMN_KEY = ["path", "cid"]


@dataclass(frozen=True)
class _MatchCriteria:
    """SQL expressions that select the columns to compare, given their ``size`` (distinct count) and ``n_rows``."""

    is_probe: str
    is_target: str
    needed: str
    sizes_match: str = "true"
    scope: str = extract_portal("path")
    weight: str = "1"


def _build_value_sets(
    records: DataFrame, criteria: _MatchCriteria
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all columns with their ``set_id`` and probe/target flags, the flagged sets, and the packed value lists."""
    packed_counts = materialize(packed_value_counts(records))
    value_counts = packed_counts.selectExpr("path", "cid", "inline(counts)")
    metrics = value_counts.groupBy("path", "cid").agg(
        *to_columns(
            "sum(n) AS n_fields",
            "sum(IF(value IS NULL, 0, n)) AS n_filled",
            "count(value) AS size",
            f"{set_fingerprint(f'value, {criteria.weight}', where='value IS NOT NULL')} AS fingerprint",
        )
    )
    column_stats = materialize(
        with_row_count(join_column_metrics(records, metrics), "n_fields").selectExpr(
            "path",
            "cid",
            f"{criteria.scope} AS scope",
            "n_rows",
            "n_filled",
            "size",
            f"unhex(md5(concat(fingerprint, '/', {criteria.scope}))) AS content",
            f"coalesce({criteria.is_probe}, false) AS is_probe",
            f"coalesce({criteria.is_target}, false) AS is_target",
        )
    )
    sets = materialize(
        column_stats.filter("is_probe OR is_target")
        .groupBy("content", "scope", "size")
        .agg(
            *to_columns(
                "min(struct(path, cid, n_filled)) AS first",
                "any(is_probe) AS is_probe",
                "any(is_target) AS is_target",
            )
        )
        .selectExpr(
            "first.*",
            "content",
            "monotonically_increasing_id() AS set_id",
            "scope",
            "size",
            f"IF(is_probe, bigint({criteria.needed}), NULL) AS needed",
            "is_target",
        )
    )
    columns = join_lookup(
        column_stats,
        sets.select("content", "set_id"),
        ["content"],
        "left",
        spread_by=["path", "cid"],
    )
    weights = f"transform(counts.n, n -> {criteria.weight}) AS weights"
    value_lists = packed_counts.selectExpr(
        f"{criteria.scope} AS scope",
        *_COLUMN_KEY,
        "part",
        "counts.value AS items",
        weights,
    )
    return materialize(columns.drop("content")), sets, value_lists


def _match_value_sets(
    records: DataFrame, criteria: _MatchCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return all columns with their ``set_id`` and probe/target flags, and the matching pairs of value sets."""
    columns, sets, value_lists = _build_value_sets(records, criteria)
    self_pairs = sets.filter("needed IS NOT NULL AND is_target").selectExpr(
        "set_id", "size", "set_id", "size", "size", "n_filled"
    )
    return columns, scoped_overlap_join(
        sets, value_lists, _COLUMN_KEY, criteria.sizes_match
    ).union(self_pairs)


def _expand_to_column_pairs(columns: DataFrame, set_pairs: DataFrame) -> DataFrame:
    """Expand set pairs to pairs of columns, ``one`` (probe) and ``other`` (target), from different datasets."""
    probes = columns.filter("is_probe").selectExpr(
        "set_id AS probe", "struct(path, cid, size, n_filled) AS one"
    )
    targets = columns.filter("is_target").selectExpr(
        "set_id AS target", "struct(path, cid, size, n_filled) AS other"
    )
    probe_matches = materialize(
        join_salted(probes, set_pairs, ["probe"], spread_by=["one"])
    )
    pairs = join_salted(
        probe_matches,
        targets,
        ["target"],
        spread_by=["one"],
        rows_per_salt=_COLUMNS_PER_TASK,
    )
    return pairs.filter("one.path != other.path")


def _unordered_pairs(
    columns: DataFrame, set_pairs: DataFrame, *metrics: str
) -> DataFrame:
    """Return each column pair once, as ``a`` and ``b``, where ``a`` has the path that sorts first."""
    pairs = _expand_to_column_pairs(columns, set_pairs).filter(
        "probe != target OR one.path < other.path"
    )
    ordered = pairs.selectExpr(
        "*", "least(one, other) AS a", "greatest(one, other) AS b"
    )
    return ordered.selectExpr(
        "a.path AS path_a",
        "a.cid AS cid_a",
        "b.path AS path_b",
        "b.cid AS cid_b",
        *metrics,
    )


def column_overlap(
    records: DataFrame, min_values: int = 20, min_jaccard: float = 0.5
) -> DataFrame:
    """Find column pairs in different datasets of a portal whose Jaccard similarity is at least ``min_jaccard``."""
    # The smaller set is the probe side. The required overlap is lowest when the target is the same size.
    criteria = _MatchCriteria(
        is_probe=f"size >= {min_values:d}",
        is_target=f"size >= {min_values:d}",
        needed=f"floor(size * 2 * {min_jaccard} / (1 + {min_jaccard}))",
        sizes_match=f"""probe_size >= {min_jaccard}D * target_size - 1
            AND (probe_size < target_size OR probe_size = target_size AND probe <= target)""",
    )
    columns, overlaps = _match_value_sets(records, criteria)
    similar_pairs = overlaps.filter(
        f"n_shared >= {min_jaccard} * (probe_size + target_size - n_shared)"
    )
    jaccard = "n_shared / (a.size + b.size - n_shared) AS jaccard"
    return _unordered_pairs(
        columns, similar_pairs, "a.size AS n_a", "b.size AS n_b", "n_shared", jaccard
    )


def key_overlap(
    records: DataFrame,
    min_values: int = 50,
    min_uniqueness: float = 0.9,
    min_jaccard: float = 0.5,
) -> DataFrame:
    """Like :func:`column_overlap`, but across all portals and only for identifier (nearly unique) columns.

    Columns are compared by MinHash sketch, so ``min_jaccard`` applies to the estimate, ``approx_jaccard``.
    """
    is_identifier = f"size >= {min_values:d} AND size >= {min_uniqueness} * n_rows"
    columns, sets, value_lists = _build_value_sets(
        records, _MatchCriteria(is_identifier, is_identifier, needed="0", scope="''")
    )
    members = explode_set_members(
        sets.select(*_COLUMN_KEY, "set_id", "size"), value_lists, _COLUMN_KEY
    )
    pairs = find_similar_sets(members, min_jaccard).union(
        sets.selectExpr("set_id", "set_id", "1D")
    )
    return _unordered_pairs(columns, pairs, "jaccard AS approx_jaccard")


def _match_inclusion_sets(
    records: DataFrame, min_values: int, min_share: float, weight: str
) -> tuple[DataFrame, DataFrame]:
    criteria = _MatchCriteria(
        is_probe=f"size >= {min_values:d}",
        is_target=f"size = n_rows AND size >= {min_share} * {min_values:d}",
        needed=f"ceil({min_share} * size)",
        sizes_match="target_size >= needed",
        weight=weight,
    )
    return _match_value_sets(records, criteria)


def inclusion_dependencies(
    records: DataFrame, min_values: int = 10, min_share: float = 0.9
) -> DataFrame:
    """Find foreign keys: columns with nearly all distinct values in a key column of another dataset in the portal."""
    return _expand_to_column_pairs(
        *_match_inclusion_sets(records, min_values, min_share, weight="n")
    ).selectExpr(
        "one.path AS child_path",
        "one.cid AS child_cid",
        "other.path AS parent_path",
        "other.cid AS parent_cid",
        "one.size AS n_values",
        "n_shared AS n_found",
        "one.n_filled - shared_weight AS n_orphan_rows",
    )


@dataclass(frozen=True)
class JoinGraph:
    """Graph of datasets linked by foreign keys. A hub is a value set in one role: foreign key or referenced key."""

    datasets: DataFrame  # path, portal, n_rows
    entrances: DataFrame  # path, hub: the dataset has a column in this hub
    links: DataFrame  # hub, linked_hub: each foreign key, in both directions

    def exits(self, links: DataFrame) -> DataFrame:
        """Join ``links`` to the ``path`` of each dataset in their ``linked_hub``."""
        return join_salted(
            self.entrances.toDF("path", "linked_hub"),
            links,
            ["linked_hub"],
            spread_by=["path"],
        )


def build_join_graph(
    records: DataFrame, min_values: int = 10, min_share: float = 0.9
) -> JoinGraph:
    """Build the graph of :func:`inclusion_dependencies`."""
    # Links do not depend on value frequencies, so columns that differ only in frequency share one set.
    columns, inclusion_pairs = _match_inclusion_sets(
        records, min_values, min_share, weight="1"
    )
    child_hub, parent_hub = "2 * {}", "2 * {} + 1"
    hubs = f"array(IF(is_probe, {child_hub.format('set_id')}, NULL), IF(is_target, {parent_hub.format('set_id')}, NULL))"
    foreign_keys = materialize(
        inclusion_pairs.selectExpr(
            f"{child_hub.format('probe')} AS child",
            f"{parent_hub.format('target')} AS parent",
        )
    )
    return JoinGraph(
        datasets=columns.filter("cid = 0").selectExpr(
            "path", "scope AS portal", "n_rows"
        ),
        entrances=columns.selectExpr("path", f"explode({hubs}) AS hub").dropna(),
        links=foreign_keys.selectExpr(
            "stack(2, child, parent, parent, child) AS (hub, linked_hub)"
        ),
    )


def joinable_groups(graph: JoinGraph) -> DataFrame:
    """Return ``(path, group_path, group_size)``: the graph's connected components, identified by their minimum path."""
    # Linking each dataset to one representative per linked hub yields the same components as linking it to all members.
    representatives = graph.entrances.groupBy("hub").agg(
        *to_columns("min(path) AS first_member")
    )
    links = join_salted(graph.links, representatives, ["hub"], spread_by=["linked_hub"])
    components = connected_components(graph.exits(links).select("first_member", "path"))
    return graph.datasets.join(
        components.withColumnRenamed("node", "path"), "path", "left"
    ).selectExpr(
        "path",
        "coalesce(component, path) AS group_path",
        "coalesce(size, 1) AS group_size",
    )


def shortest_join_paths(graph: JoinGraph) -> DataFrame:
    """Return ``(path, start_path, hops, via_path)``: the shortest join paths from each portal's largest dataset."""
    start_nodes = first_per_key(graph.datasets, ["portal"], ["-n_rows", "path"]).select(
        "path"
    )
    exits = graph.exits(graph.links).select("path", "hub")
    return shortest_paths(start_nodes, graph.entrances, exits).toDF(
        "path", "start_path", "hops", "via_path"
    )
