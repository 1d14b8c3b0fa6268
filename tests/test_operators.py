"""General-purpose operators, checked on skewed input against plain Python."""

import random
from itertools import accumulate, permutations

import pytest

from portalyard.operators import graph, joins, ordering
from portalyard.operators.constraints import (
    ConstraintError,
    Constraints,
    enforce_constraints,
    find_violations,
)
from portalyard.operators.overlap import (
    overlap_join,
    find_prefix_matches,
    probes_and_targets,
)
from tests.comparing import assert_rows, rows_of


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a tenth of the rest have a null key."""
    return spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 500 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = spark.range(400).selectExpr("nullif(id % 300, 7) AS key", "id AS detail")
    salted = joins.join_salted(
        skewed, lookup, ["key"], how, spread_by=["id"], rows_per_salt=20
    )
    assert_rows(salted, rows_of(skewed.join(lookup, "key", how)))


def test_salted_join_distributes_hot_key_evenly(spark, skewed, as_if_huge):
    joined = joins.join_lookup(
        skewed, spark.range(500).toDF("key"), ["key"], "left", spread_by=["id"]
    )
    partition_sizes = (
        joined.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in rows_of(partition_sizes)) < 3000 / 8 * 1.3


def test_broadcasts_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(
        spark.range(2).selectExpr("repeat('x', 6000) AS text")
    )
    assert not joins.fits_broadcast(
        spark.range(2).selectExpr("sequence(1, 3000) AS numbers")
    )


def test_running_totals_cross_partition_boundaries(skewed, as_if_huge):
    totals = rows_of(
        ordering.with_running_totals(skewed, ["id"], ["key"], i="1", total="id")
    )
    for key in (0, None, 2):
        key_rows = [row[1:] for row in totals if row[0] == key]
        ids = [row[0] for row in key_rows]
        assert key_rows == list(zip(ids, range(len(ids)), accumulate(ids, initial=0)))


def test_row_numbering_and_preview(spark, skewed):
    assert_rows(
        ordering.number_rows(skewed, ["id"]).select("id", "i"),
        [(i, i) for i in range(3000)],
    )
    assert_rows(
        ordering.preview(ordering.integer_range(spark, 10_000), 3, ["i"]),
        [(0,), (1,), (2,)],
    )


def test_bloom_and_pushdown_filters_keep_all_join_matches(spark, skewed):
    for keys in ([], [7, 400], range(100, 700)):
        keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
        matching = set(rows_of(skewed.join(keys_df, "key")))
        candidates, rejected = (
            set(rows_of(df))
            for df in joins.split_by_bloom_filter(skewed, keys_df, "key")
        )
        assert (
            candidates == matching
            and len(candidates | rejected) == len(candidates) + len(rejected) == 3000
        )
        assert (
            set(
                rows_of(
                    skewed.filter(joins.build_pushdown_filter(keys_df, "key")).dropna()
                )
            )
            == matching
        )


def test_overlap_join_matches_brute_force(spark):
    rng = random.Random(5)
    sets = [
        {int(rng.paretovariate(0.6)) for _ in range(rng.randrange(1, 60))}
        for _ in range(40)
    ]
    members = spark.createDataFrame(
        [
            (
                x,
                i,
                len(elements),
                (len(elements) + 1) // 2 if i % 4 else None,
                i % 3 > 0,
                x % 5,
            )
            for i, elements in enumerate(sets)
            for x in elements
        ],
        "x bigint, set_id int, size int, needed int, is_target boolean, weight int",
    )
    expected = [
        (i, len(a), j, len(b), len(a & b), sum(x % 5 for x in a & b))
        for (i, a), (j, b) in permutations(enumerate(sets), 2)
        if i % 4 and j % 3 and 2 * len(a & b) >= len(a)
    ]
    assert_rows(overlap_join(members, ["x"]), expected)


def test_serial_ids_shared_by_all_columns_generate_no_candidates(spark):
    """Each of 250 columns holds the same 300 serial ids, plus 300 values shared with exactly one other column."""
    members = spark.range(250 * 600).selectExpr(
        "IF(id % 600 < 300, id % 600, id DIV 1200 * 1000 + id % 600) AS x",
        "id DIV 600 AS set_id",
        *("600 AS size", "400 AS needed", "true AS is_target", "1 AS weight"),
    )
    prefix_matches = find_prefix_matches(
        *probes_and_targets(members, ["x"]), ["x"], "true"
    )
    assert (
        prefix_matches.select("probe", "target").distinct().count()
        == 250
        == overlap_join(members, ["x"]).count()
    )
    assert prefix_matches.count() < members.count()


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(f"c{i * 37 % 200:04d}", f"c{(i + 1) * 37 % 200:04d}") for i in range(199)]
    star = [("s9999", f"s{i:04d}") for i in range(500)]
    edges = spark.createDataFrame(
        [*chain, *star, ("loop", "loop"), ("y", "x"), ("z", None)], "a string, b string"
    )
    sizes = graph.connected_components(edges).groupBy("component", "size").count()
    assert_rows(sizes, [("c0000", 200, 200), ("s0000", 501, 501), ("x", 2, 2)])


def test_shortest_paths_break_ties_by_smallest_predecessor(spark):
    cliques = ["sba", "bc", "ac", "cde", "xy"]
    members = spark.createDataFrame(
        [(node, hub) for hub in cliques for node in hub], "node string, hub string"
    )
    paths = graph.shortest_paths(
        spark.createDataFrame([("s",), ("t",)]), members, members
    )
    expected = [
        ("s", "s", 0, None),
        ("a", "s", 1, "s"),
        ("b", "s", 1, "s"),
        ("c", "s", 2, "a"),
    ]
    assert_rows(
        paths, [*expected, ("d", "s", 3, "c"), ("e", "s", 3, "c"), ("t", "t", 0, None)]
    )


def test_constraint_violations_are_counted_and_rejected(spark):
    tables = {
        "parents": spark.createDataFrame([(1,), (1,), (2,)], "parent int"),
        "children": spark.createDataFrame(
            [(1, 2, "a"), (2, 9, None), (None, None, "b")],
            "id int, parent int, name string",
        ),
    }
    constraints = {
        "parents": Constraints(["parent"]),
        "children": Constraints(["id"], ["name"], {"parents": ["parent"]}),
    }
    violations = ["key missing from parents", "null id", "null name"]
    expected = [
        ("parents", "repeated key", 1),
        *(("children", violation, 1) for violation in violations),
    ]
    assert_rows(find_violations(tables, constraints), expected)
    with pytest.raises(ConstraintError, match="parents: repeated key"):
        enforce_constraints(tables, constraints)
