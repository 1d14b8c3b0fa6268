"""Tests for incremental updates to the JSON path inventory and its schema drift."""

import pytest

from portalyard.jobs.json_inventory import update_inventory
from tests.comparing import assert_rows
from tests.odd_rows import make_catalog_file


@pytest.fixture
def drift_after(table, tmp_path):
    """Return a function that ingests ``(crawl_no, entries...)`` tuples and returns the resulting schema drift."""

    def ingest_crawls(*crawls):
        files_df = table(
            "crawl_files",
            [
                ("a/a.json", crawl_no, 0, make_catalog_file(*entries))
                for crawl_no, *entries in crawls
            ],
        )
        drift_df = update_inventory(files_df, str(tmp_path)).read("drift")
        return drift_df.select(
            "json_path", "old_crawl_no", "crawl_no", "change", "is_breaking"
        )

    return ingest_crawls


def test_skips_empty_crawls_and_flags_breaking_changes(drift_after):
    old_entry = {"gone": 1, "count": 1, "emptied": 1, "filled": None, "sparse": 1}
    new_entry = {"count": "1", "emptied": None, "filled": 1, "sparse": 1, "added": []}
    assert_rows(
        drift_after((1, old_entry), (2,), (3, new_entry, {"sparse": None})),
        [
            ("$.gone", 1, 3, "vanished", True),
            ("$.count", 1, 3, "retyped", True),
            ("$.emptied", 1, 3, "retyped", True),
            ("$.filled", 1, 3, "retyped", False),
            ("$.sparse", 1, 3, "retyped", False),
            ("$.added", 1, 3, "appeared", False),
        ],
    )


def test_handles_late_arriving_crawls_and_reparses_only_the_latest(
    drift_after, stop_at_commit
):
    assert_rows(drift_after((1, {"a": 1}), (3, {})), [("$.a", 1, 3, "vanished", True)])
    with stop_at_commit(2):
        drift_after((2, {"b": 1}))
    assert_rows(drift_after((1, {"unread": 1}), (3, {}, {"a": 2})), [])
    assert_rows(
        drift_after((2, {})),
        [("$.a", 1, 2, "vanished", True), ("$.a", 2, 3, "appeared", False)],
    )
