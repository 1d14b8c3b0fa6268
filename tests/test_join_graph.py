"""Tests for how the join graph groups equivalent columns."""

from portalyard.operators.datasets import relations
from tests.comparing import assert_rows
from tests.odd_rows import records


def test_columns_differing_only_in_value_counts_share_a_hub_node(table):
    keyed_paths, keyless_paths = (
        [f"{portal}/aaaa-000{n}.csv" for n in range(4)] for portal in "pq"
    )
    files = (
        records(path, "id", *(str(n % 10) for n in range(10 + i)))
        for i, path in enumerate(keyed_paths + keyless_paths)
    )
    graph = relations.build_join_graph(
        table("dataset_records", [record for file in files for record in file])
    )
    expected = [(path, keyed_paths[0], 4) for path in keyed_paths] + [
        (path, path, 1) for path in keyless_paths
    ]
    assert_rows(relations.joinable_groups(graph), expected)
    assert graph.links.count() == 2
