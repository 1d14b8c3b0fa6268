"""Shuffle volume of repairing dangling foreign keys."""

from portalyard.operators.datasets import repairs
from tests.comparing import assert_rows
from tests.odd_rows import records


def test_joins_facts_only_for_orphan_rows(table, monkeypatch):
    joined_row_counts = []
    join_lookup = repairs.join_lookup

    def spy_join_lookup(df, *args, **kwargs):
        if "facts" in df.columns or "parent_facts" in df.columns:
            joined_row_counts.append(df.count())
        return join_lookup(df, *args, **kwargs)

    monkeypatch.setattr(repairs, "join_lookup", spy_join_lookup)
    keys = [f"key-{n:02d}" for n in range(20)]
    rows = records("p/aaaa-0001.csv", "id", *keys) + records(
        "p/aaaa-0002.csv", "id", *keys, *keys, "ky-07"
    )
    repaired = repairs.propose_key_repairs(table("dataset_records", rows))
    assert_rows(repaired.select("bad_value", "repaired_value"), [("ky-07", "key-07")])
    assert joined_row_counts == [1]
