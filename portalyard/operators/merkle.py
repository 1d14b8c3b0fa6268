"""Merkle trees (Merkle, 1987) over numbered table partitions, to find where two copies differ without shuffling rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from portalyard.functions.sql import bag_fingerprint, to_columns, identifier
from portalyard.sources.scratch import materialize

FANOUT = 16


def rows_fingerprint(schema: StructType, where: str = "true") -> str:
    """Return a SQL aggregate that fingerprints every value in the schema's columns.

    Each row's JSON is included because hashing the columns alone misses nulls and nesting.
    """
    atomic_columns = (
        identifier(column.name)
        for column in schema
        if isinstance(column.dataType, AtomicType)
    )
    return bag_fingerprint(
        ", ".join(
            [
                f"to_json(struct({', '.join(map(identifier, schema.names))}))",
                *atomic_columns,
            ]
        ),
        where,
    )


def merkle_tree(rows: DataFrame, leaf: str, n_leaves: int) -> list[DataFrame]:
    """Return a ``(node, digest)`` DataFrame per level, from the root down to the leaf IDs in the column ``leaf``.

    Leaf digests are independent of row order, so each task can pre-aggregate its own rows. Empty nodes are omitted.
    """
    leaves = rows.groupBy(leaf).agg(F.expr(rows_fingerprint(rows.drop(leaf).schema)))
    levels = [materialize(leaves.toDF("node", "digest"))]
    while FANOUT ** (len(levels) - 1) < n_leaves:
        digest = "sha2(to_json(sort_array(collect_list(struct(node, digest)))), 256)"
        levels.append(
            levels[-1]
            .groupBy(*to_columns(f"node DIV {FANOUT}"))
            .agg(*to_columns(digest))
            .toDF("node", "digest")
        )
    return levels[::-1]


def find_differing_leaves(
    left_tree: list[DataFrame], right_tree: list[DataFrame]
) -> list[int]:
    """Return the IDs of the leaves that differ between two trees. Only the children of differing nodes are compared."""
    differing_nodes = [0]
    for level_pair in zip(left_tree, right_tree, strict=True):
        if differing_nodes:
            left, right = (
                level.filter(
                    f"node DIV {FANOUT} IN ({', '.join(map(str, differing_nodes))})"
                )
                for level in level_pair
            )
            unmatched = (
                left.union(right).groupBy("node", "digest").count().filter("count = 1")
            )
            differing_nodes = sorted({row.node for row in unmatched.collect()})
    return differing_nodes
