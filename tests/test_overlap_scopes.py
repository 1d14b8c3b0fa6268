"""The scoped overlap join, which processes each small scope in a single task."""

import random
from itertools import permutations

import pytest

from portalyard.operators import overlap
from portalyard.operators.datasets import relations
from tests.comparing import assert_rows
from tests.odd_rows import records

A = "p/aaaa-0001.csv"
B = "p/aaaa-0002.csv"
C = "p/aaaa-0003.csv"
ALONE = "q/aaaa-0004.csv"


@pytest.fixture
def portals(table):
    files = (
        records(A, "id", *map(str, range(40))),
        records(B, "id,parent", *([100 + n, n % 25] for n in range(30))),
        records(C, "parent", *(str(100 + n % 10) for n in range(20))),
        records(ALONE, "id", *map(str, range(39))),
    )
    return table("dataset_records", [record for file in files for record in file])


@pytest.fixture
def dealt_out(monkeypatch):
    """Record how many members each overlap join shuffles as individual rows."""
    counts = []
    probes_and_targets = overlap.probes_and_targets

    def spy_probes_and_targets(members, *args):
        counts.append(members.count())
        return probes_and_targets(members, *args)

    monkeypatch.setattr(overlap, "probes_and_targets", spy_probes_and_targets)
    return counts


def test_small_and_large_scopes_match_brute_force(spark, monkeypatch, dealt_out):
    monkeypatch.setattr(overlap, "SMALL_SCOPE_SETS", 12)
    monkeypatch.setattr(overlap, "SMALL_SCOPE_MEMBERS", 200)
    rng = random.Random(1)
    set_specs = (
        [("small", 8)] * 12
        + [("", 8)] * 5
        + [("many sets", 8)] * 13
        + [("many values", 90)] * 4
    )
    value_lists = [rng.sample(range(n + 2), n - rng.randrange(2)) for _, n in set_specs]
    weights = [{str(x): rng.randint(1, 9) for x in items} for items in value_lists]
    sets = [
        (
            scope,
            f"set {i}",
            i,
            len(item_weights),
            len(item_weights) - 2 if i % 5 else None,
            i % 4 > 0,
        )
        for i, ((scope, _), item_weights) in enumerate(zip(set_specs, weights))
    ]
    lists = [("small", "no set", 0, ["1", "2"], [1, 1])] + [
        (
            scope,
            name,
            part,
            [None, *list(item_weights)[part::2]],
            [7, *list(item_weights.values())[part::2]],
        )
        for (scope, name, *_), item_weights in zip(sets, weights)
        for part in (0, 1)
    ]
    key_schema = "scope string, name string"
    pairs = overlap.scoped_overlap_join(
        spark.createDataFrame(
            sets,
            f"{key_schema}, set_id long, size long, needed long, is_target boolean",
        ),
        spark.createDataFrame(
            lists, f"{key_schema}, part long, items array<string>, weights array<long>"
        ),
        ["name"],
        "probe_size <= target_size",
    )
    expected = [
        (
            probe,
            size,
            target,
            target_size,
            len(shared),
            sum(weights[probe][x] for x in shared),
        )
        for (scope, _, probe, size, min_overlap, _), (
            target_scope,
            _,
            target,
            target_size,
            _,
            is_target,
        ) in permutations(sets, 2)
        if scope == target_scope and min_overlap and is_target and size <= target_size
        if len(shared := weights[probe].keys() & weights[target].keys()) >= min_overlap
    ]
    assert len({sets[probe][0] for probe, *_ in expected}) == 4
    assert_rows(pairs, expected)
    assert dealt_out == [
        sum(size for scope, _, _, size, *_ in sets if scope.startswith("many"))
    ]


def test_join_paths_skip_per_value_shuffle_for_small_portals(portals, dealt_out):
    paths = relations.shortest_join_paths(relations.build_join_graph(portals))
    assert_rows(
        paths, [(A, A, 0, None), (B, A, 1, A), (C, A, 2, B), (ALONE, ALONE, 0, None)]
    )
    assert dealt_out == [0]


def test_joinable_groups_skip_per_value_shuffle_for_small_portals(portals, dealt_out):
    groups = relations.joinable_groups(relations.build_join_graph(portals))
    assert_rows(groups, [(A, A, 3), (B, A, 3), (C, A, 3), (ALONE, ALONE, 1)])
    assert dealt_out == [0]


def test_column_overlap_skips_per_value_shuffle_for_small_portals(portals, dealt_out):
    assert_rows(relations.column_overlap(portals), [(A, 0, B, 1, 40, 25, 25, 25 / 40)])
    assert dealt_out == [0]
