"""Connected components and shortest paths over edge tables, using iterative joins that salt high-degree nodes."""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.sql import to_columns
from portalyard.operators.joins import fits_broadcast, join_lookup, join_salted
from portalyard.session import run_concurrently
from portalyard.sources.scratch import materialize


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges, min_neighbours.toDF("low", "least"), ["low"], "left", spread_by=["high"]
    )
    return materialize(joined.selectExpr("high", "coalesce(least, low) AS low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbour_bounds = edges.groupBy("high").agg(
        *to_columns("min(low) AS least", "max(low) AS greatest")
    )
    multi_parent_nodes = neighbour_bounds.filter("least < greatest").drop("greatest")
    joined = join_lookup(edges, multi_parent_nodes, ["high"], "left", spread_by=["low"])
    return materialize(
        joined.selectExpr(
            "if(least < low, low, high) AS high", "coalesce(least, low) AS low"
        ).distinct()
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-root node of the ``(a, b)`` edges; the root is the minimum node.

    Alternates large-star and small-star steps until each component is a star around its root. The edge count never
    grows, and the number of iterations is polylogarithmic (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii,
    2014). Nodes may have any orderable type. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    current_edges = materialize(
        valid_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while True:
        unconverged_nodes = materialize(
            current_edges.selectExpr(
                "stack(2, high, low, low, NULL) AS (node, smaller)"
            )
            .groupBy("node")
            .agg(*to_columns("min(smaller) AS least", "count(*) AS degree"))
            .filter("least IS NOT NULL AND degree > 1")
            .drop("degree")
        )
        if unconverged_nodes.isEmpty():
            return current_edges.toDF("node", "component")
        current_edges = _small_star(_large_star(current_edges, unconverged_nodes))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each non-isolated node; ``component`` is the component's minimum node."""
    leaves = find_component_roots(edges)
    sizes = materialize(
        leaves.groupBy("component").agg(*to_columns("count(*) + 1 AS size"))
    )
    leaves_with_size = join_lookup(leaves, sizes, ["component"], spread_by=["node"])
    return sizes.selectExpr("component AS node", "component", "size").unionByName(
        leaves_with_size
    )


def shortest_paths(
    sources: DataFrame, to_hub: DataFrame, from_hub: DataFrame
) -> DataFrame:
    """Return ``(node, start, hops, via)`` for each node reachable from ``sources``, using breadth-first search.

    Edges go through hubs, so a clique can be represented without listing every pair: one hop leads from any node in
    ``to_hub`` to any node in ``from_hub`` with the same hub. Both tables are ``(node, hub)``, and the resulting graph
    must be undirected. ``via`` is the smallest neighbour that is one hop closer to a source.
    """
    initial_frontier = sources.toDF("node").selectExpr(
        "node", "node AS start", "0 AS hops", "nullif(node, node) AS via"
    )
    inputs = (
        to_hub.toDF("node", "hub"),
        from_hub.toDF("node", "hub"),
        initial_frontier,
    )
    to_hub, from_hub, *levels = run_concurrently(
        sources.sparkSession, *(partial(materialize, df) for df in inputs)
    )
    # Estimate the size of the edge tables once rather than at every hop.
    can_broadcast = fits_broadcast(to_hub.union(from_hub))
    for hops in count(1):
        frontier_edges = levels[-1].join(
            F.broadcast(to_hub) if can_broadcast else to_hub, "node"
        )
        reached_hubs = frontier_edges.groupBy("hub").agg(
            *to_columns("min(struct(node, start)) AS origin")
        )
        if can_broadcast:
            neighbours = reached_hubs.join(F.broadcast(from_hub), "hub")
        else:
            neighbours = join_salted(
                from_hub, reached_hubs, ["hub"], spread_by=["node"]
            )
        # In an undirected graph, any previously visited neighbour is in one of the last two levels.
        next_frontier = materialize(
            neighbours.groupBy("node")
            .agg(*to_columns("min(origin) AS origin"))
            .join(reduce(DataFrame.union, levels[-2:]), "node", "anti")
            .selectExpr("node", "origin.start", f"{hops} AS hops", "origin.node AS via")
        )
        if next_frontier.isEmpty():
            break
        levels.append(next_frontier)
    return reduce(DataFrame.union, levels)
