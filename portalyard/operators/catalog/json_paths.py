"""Profile schemaless JSON: list every path at any depth, with its value types and counts.

Documents are parsed once, as variants, and traversed breadth-first within their own rows. The traversal therefore runs
in the JVM, needs no schema and shuffles only each task's partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.json import parse_json, try_decode_utf8
from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.operators.catalog.crawls import catalog_files
from portalyard.operators.joins import join_lookup
from portalyard.session import held_settings
from portalyard.sources.scratch import materialize

# Spark's JSON parser rejects documents nested deeper than this.
_MAX_DEPTH = 1000
_ENTRIES_PER_CHUNK = 256


def _node_expr(path: str, value: str) -> str:
    """Build a node struct: the path and its value, unpacked one level as ``members`` or ``elements``, or a ``scalar``."""
    members, elements = (
        f"try_cast({value} AS {data_type})"
        for data_type in ("MAP<STRING, VARIANT>", "ARRAY<VARIANT>")
    )
    return f"struct({path} AS path, {members} AS members, {elements} AS elements, {value} AS scalar)"


_NODE_TYPE_EXPR = """CASE
    WHEN node.members IS NOT NULL THEN 'object'
    WHEN node.elements IS NOT NULL THEN 'array'
    WHEN node.scalar IS NULL OR is_variant_null(node.scalar) THEN 'null'
    WHEN schema_of_variant(node.scalar) = 'STRING' THEN 'string'
    WHEN schema_of_variant(node.scalar) = 'BOOLEAN' THEN 'boolean'
    ELSE 'number'
END"""
_CHILDREN_EXPR = f"""coalesce(
    transform(map_entries(node.members), member -> {_node_expr("concat(node.path, '.', member.key)", "member.value")}),
    transform(node.elements, element -> {_node_expr("concat(node.path, '[]')", "element")}),
    array())"""


def typed_paths(document: str) -> str:
    """Return a SQL expression listing each value in a variant, root included, as type and path, e.g. ``null $.a[]``."""
    next_state = f"""struct(
        flatten(transform(walk.nodes, node -> {_CHILDREN_EXPR})) AS nodes,
        concat(walk.found, transform(walk.nodes, node -> concat({_NODE_TYPE_EXPR}, ' ', node.path))) AS found)"""
    initial_state = f"""struct(array({_node_expr("'$'", document)}) AS nodes, CAST(array() AS ARRAY<STRING>) AS found)"""

    # Traverse in batches of 32 levels so that shallow documents skip most of the no-op iterations up to the max depth.
    def build_loop_expr(max_iterations: int, initial: str, step: str) -> str:
        return f"aggregate(sequence(1, {max_iterations}), {initial}, (walk, _) -> IF(size(walk.nodes) = 0, walk, {step}))"

    return f"{build_loop_expr(_MAX_DEPTH // 32 + 1, initial_state, build_loop_expr(32, 'walk', next_state))}.found"


def path_inventory(df: DataFrame, document: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., json_path, json_type, n_values, n_documents)`` for a variant column.

    A path starts with ``$``, followed by ``.name`` for each object member and ``[]`` for each array element. Nulls and
    empty containers count as values, missing members do not, and strings are never parsed as nested JSON.
    """
    with_paths = with_column_evaluated_once(df, "_found", typed_paths(document))
    path_arrays = with_paths.selectExpr(
        *by, "posexplode(array(_found, array_distinct(_found))) AS (_once, _paths)"
    )
    path_counts = (
        path_arrays.selectExpr(*by, "_once", "explode_outer(_paths) AS _path")
        .groupBy(*by, "_path")
        .agg(
            *to_columns(
                "count_if(_once = 0) AS n_values", "count_if(_once = 1) AS n_documents"
            )
        )
    )
    path_and_type = (
        "substring(_path, instr(_path, ' ') + 1) AS json_path",
        "substring_index(_path, ' ', 1) AS json_type",
    )
    return path_counts.selectExpr(*by, *path_and_type, "n_values", "n_documents")


def catalog_json_paths(files: DataFrame, *within: str) -> DataFrame:
    """Return the :func:`path_inventory` of one crawl's entries by ``domain``. Duplicate JSON keys keep the last value.

    To profile several crawls separately in a single pass, give the columns that identify a crawl as ``within``.
    """
    results_expr = parse_json(
        try_decode_utf8("content"), "struct<results:array<variant>>", on_mismatch="NULL"
    )
    exploded = catalog_files(files).selectExpr(
        *within, "path", f"posexplode({results_expr}.results) AS (pos, entry)"
    )
    # A single shuffle both spreads a large file across tasks and deduplicates the entries of repeated files.
    repartitioned = exploded.withColumn(
        "share", F.expr(f"pos DIV {_ENTRIES_PER_CHUNK}")
    ).repartition("path", "share")
    entries = repartitioned.groupBy("path", "share", "pos", *within).agg(
        F.first("entry").alias("entry")
    )
    with_domain = entries.withColumn(
        "domain", F.try_variant_get("entry", "$.metadata.domain", "string")
    )
    inventory = path_inventory(
        with_domain, "entry", [*within, "domain"]
    ).withColumnRenamed("n_documents", "n_entries")
    with held_settings(
        files.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(inventory)


def path_drift(inventory: DataFrame) -> DataFrame:
    """Detect schema drift in the output of :func:`catalog_json_paths` grouped by ``crawl_no``.

    Report paths that ``appeared``, ``vanished`` or were ``retyped`` since ``old_crawl_no``, the latest earlier crawl in
    which the portal had entries. Neither a failed download nor a portal's first crawl therefore counts as drift.
    A path is retyped if its set of types differs, including null. ``is_breaking`` flags changes that affect consumers
    of the old crawl: the path had non-null values, and now has either none or a value of a new type.
    """
    # Wrapping the domain in a struct makes the join null-safe, so entries without a domain are compared too.
    paths = inventory.selectExpr("struct(domain) AS portal", "* EXCEPT (domain)")
    previous_crawl_expr = (
        "lag(crawl_no) OVER (PARTITION BY portal ORDER BY crawl_no) AS old_no"
    )
    crawl_pairs = (
        paths.filter("json_path = '$'")
        .select("portal", "crawl_no")
        .distinct()
        .selectExpr("*", previous_crawl_expr)
    )
    explode_pair_expr = "explode(array(old_no, crawl_no)) AS crawl_no"
    pair_lookup = materialize(
        crawl_pairs.dropna().selectExpr(
            "portal", "old_no", "crawl_no AS new_no", explode_pair_expr
        )
    )

    def collect_types(crawl_col: str) -> str:
        return (
            f"sort_array(collect_list(json_type) FILTER (WHERE crawl_no = {crawl_col}))"
        )

    compared = (
        join_lookup(paths, pair_lookup, ["portal", "crawl_no"], spread_by=["json_path"])
        .groupBy("portal", "json_path", "old_no", "new_no")
        .agg(
            *to_columns(
                f"{collect_types('old_no')} AS old_types",
                f"{collect_types('new_no')} AS new_types",
                "sum(IF(crawl_no = old_no, n_values, 0)) AS n_old_values",
                "sum(IF(crawl_no = new_no, n_values, 0)) AS n_new_values",
            )
        )
    )
    old_non_null = "array_remove(old_types, 'null')"
    new_non_null = "array_remove(new_types, 'null')"
    return compared.filter("old_types != new_types").selectExpr(
        "portal.domain",
        "json_path",
        "old_no AS old_crawl_no",
        "new_no AS crawl_no",
        "CASE 0 WHEN n_old_values THEN 'appeared' WHEN n_new_values THEN 'vanished' ELSE 'retyped' END AS change",
        "* EXCEPT (portal, json_path, old_no, new_no)",
        f"size({old_non_null}) > 0 AND (size({new_non_null}) = 0 OR size(array_except({new_non_null}, {old_non_null})) > 0) AS is_breaking",
    )
