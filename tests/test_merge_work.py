"""Shuffle volume of a merge and prefetching of the next crawl."""

import json
import threading

from portalyard.jobs import merge
from tests.comparing import assert_rows


def crawl(crawl_no, names):
    results = [
        {
            "resource": {
                "id": f"aaaa-{i:04d}",
                "name": name,
                "page_views": {"page_views_total": crawl_no},
            }
        }
        for i, name in enumerate(names)
    ]
    return {
        "path": "p/p.json",
        "crawl_no": crawl_no,
        "mtime": 1,
        "content": json.dumps({"results": results}).encode(),
    }


def test_merge_prefetches_next_crawl_and_sorts_only_changed_envelopes(
    table, monkeypatch, tmp_path
):
    read_entries = merge.read_entries
    first_entries = merge.first_entries
    publish = merge.publish
    parse_started = threading.Event()
    parse_started_at_publish = []
    sorted_envelope_counts = []

    def spy_read_entries(files):
        parse_started.set()
        return read_entries(files)

    def spy_publish(store):
        parse_started_at_publish.append(parse_started.wait(10))
        return publish(store)

    def spy_first_entries(entries):
        if "envelope" in entries.columns:
            sorted_envelope_counts.append(entries.count())
        return first_entries(entries)

    for name, spy in (
        ("read_entries", spy_read_entries),
        ("publish", spy_publish),
        ("first_entries", spy_first_entries),
    ):
        monkeypatch.setattr(merge, name, spy)
    crawls = table(
        "crawl_files", [crawl(1, "abcde"), crawl(2, "abXde"), crawl(2, "abXde")]
    )
    resources = merge.merge_crawls(crawls, str(tmp_path)).read("resources")
    assert_rows(
        resources.select("name", "written_by"),
        [("X", "merge"), *((name, "load") for name in "abde")],
    )
    assert sorted_envelope_counts == [2]
    assert parse_started_at_publish == [True, True]
