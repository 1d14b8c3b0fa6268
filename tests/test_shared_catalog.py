"""Incremental loads, merges and changes to one catalog must produce the same tables as a full rebuild."""

import json
from datetime import UTC, datetime

import pytest

from portalyard.jobs import catalog, ingest, load, merge, upkeep
from portalyard.jobs.search import search_catalog
from portalyard.operators.catalog.resources import FLAT_VIEWS
from portalyard.operators.search.index import RESOURCE_INDEX
from portalyard.sources.inputs import read_input, stream_input
from portalyard.sources.namespace import generate_unique_namespace
from portalyard.sources.store import Store
from portalyard.streaming.catalog import apply_change_batch, ingest_files
from portalyard.streaming.feeds import process_available_batches
from tests.brute_force import loading as expected
from tests.comparing import assert_rows, rows_of
from tests.odd_rows import make_catalog_file, envelope, rows

LOTS_ENVELOPE = envelope(
    "aaaa-0001",
    "a",
    [("Area", "Number", "In sqft"), ("Note", "Text", None)],
    name="Lots",
)
WELLS_ENVELOPE = envelope(
    "aaaa-0002", "b", [("Depth", "Number", "Water depth")], name="Wells"
)


@pytest.fixture
def crawl(table):
    def make_crawl_files(mtime, **envelopes_by_file):
        files = (
            (f"{name}.json", 1, mtime, make_catalog_file(*envelopes))
            for name, envelopes in envelopes_by_file.items()
        )
        return table("crawl_files", rows("crawl_files", *files))

    return make_crawl_files


def test_tables_match_full_rebuild_after_resumed_merge_and_change_feed(
    spark, odd, tmp_path, stop_at_commit
):
    crawls = read_input(spark, odd.folder, "crawl_files")
    output_dir = str(tmp_path / "kept")
    with stop_at_commit(3):
        merge.merge_crawls(crawls, output_dir)
    assert merge.merge_crawls(crawls, output_dir).version == 4
    incremental = process_available_batches(
        stream_input(spark, odd.folder, "resource_changes"),
        output_dir,
        apply_change_batch,
    )
    resources = incremental.read("resources")
    expected_rows = [row[:4] for row in expected.catalog_lifecycle(odd.tables)]
    assert_rows(
        resources.select("resource_id", "domain", "name", "written_by"), expected_rows
    )

    rebuilt = catalog.open_catalog(spark, str(tmp_path / "fresh"))
    catalog.write_resources(rebuilt, resources, "load")
    for name in ("domains", "columns", "resource_index", "column_index"):
        assert_rows(incremental.read(name), rows_of(rebuilt.read(name)))
    assert_rows(
        incremental.read("quarantine").filter("relation = 'column'"),
        rows_of(rebuilt.read("quarantine")),
    )
    assert (
        rows_of(search_catalog(incremental, "the"))
        == rows_of(search_catalog(rebuilt, "the"))
        != []
    )
    catalog.publish(incremental)


def test_namespace_views_reflect_later_writes(
    spark, table, crawl, tmp_path, monkeypatch
):
    namespace = generate_unique_namespace("test")
    output_dir = str(tmp_path / "a catalog")
    store = load.load_catalog(
        ingest.Crawl.of_table(crawl(1, a=[LOTS_ENVELOPE])),
        output_dir,
        namespace,
        indexes=(),
    )
    merge.merge_crawl(store, crawl(2, b=[WELLS_ENVELOPE]))
    assert_rows(
        spark.sql(f"SELECT name FROM {namespace}.resource_details"),
        [("Lots",), ("Wells",)],
    )

    change_time = datetime(2024, 2, 1, tzinfo=UTC)
    tagged_json = json.dumps(
        WELLS_ENVELOPE
        | {"classification": {"categories": ["water"], "domain_tags": ["deep"]}}
    )
    changes = [
        (1, "aaaa-0001", None, "delete", change_time, None),
        (2, "aaaa-0002", "b", "update", change_time, tagged_json),
    ]
    batch = table("resource_changes", rows("resource_changes", *changes))

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "attach_store", raise_interrupted)
        catalog.apply_changes(store, batch)
    catalog.apply_changes(Store(spark, output_dir), batch)
    assert_rows(spark.table(f"{namespace}.domains"), [("b", 1)])
    assert_rows(spark.table(f"{namespace}.resource_tags"), [("aaaa-0002", 0, "deep")])
    for name, view in FLAT_VIEWS.items():
        assert_rows(
            spark.table(f"{namespace}.{name}"),
            rows_of(view(Store(spark, output_dir).read("resources"))),
        )


def test_incremental_load_parses_and_writes_only_changes(
    spark, crawl, tmp_path, monkeypatch
):
    parks = envelope("aaaa-0003", "c", name="Parks")
    removed = envelope("aaaa-0004", "d", name="Gone")
    load.load_catalog(
        ingest.Crawl.of_table(
            crawl(1, a=[LOTS_ENVELOPE, removed], b=[LOTS_ENVELOPE], c=[parks])
        ),
        str(tmp_path),
        indexes=(),
    )
    captured = {}

    def install_spy(name, function, arg_index, column):
        def spy(*args):
            captured[name] = sorted(row[column] for row in args[arg_index].collect())
            return function(*args)

        monkeypatch.setattr(load, name, spy)

    install_spy("read_entries", load.read_entries, 0, "path")
    install_spy("write_resources", load.write_resources, 1, "resource_id")
    store = load.load_catalog(
        ingest.Crawl.of_table(
            crawl(2, a=[WELLS_ENVELOPE], b=[LOTS_ENVELOPE], c=[parks])
        ),
        str(tmp_path),
    )
    assert captured == {
        "read_entries": ["a.json"],
        "write_resources": ["aaaa-0001", "aaaa-0002"],
    }
    expected_paths = [("Lots", "b.json"), ("Wells", "a.json"), ("Parks", "c.json")]
    assert_rows(store.read("resources").select("name", "path"), expected_paths)
    assert_rows(store.read("domains"), [("a", 1), ("b", 1), ("c", 1)])
    assert_rows(
        store.read("quarantine").select("path", "reason"),
        [("b.json", "missing_description")],
    )


def test_job_rejects_tables_written_by_another_job(spark, table, crawl, tmp_path):
    files = crawl(1, a=[LOTS_ENVELOPE])
    listings = spark.createDataFrame(
        [(1, 0, "a", 1)], ["list_id", "pos", "domain", "count"]
    )
    ingest_files(Store(spark, str(tmp_path / "other")), files)
    with pytest.raises(ValueError, match="is no catalog"):
        load.load_catalog(ingest.Crawl.of_table(files), str(tmp_path / "other"))

    store = load.load_catalog(
        ingest.Crawl.of_table(files), str(tmp_path / "catalog"), indexes=()
    )
    with pytest.raises(ValueError, match="another schema"):
        store.upsert("resources", table("stored_resources", []), ["resource_id"])
    with pytest.raises(ValueError, match="another schema"):
        load.load_listed_catalogs(listings, files, store.root)
    with pytest.raises(ValueError, match="resources of its own"):
        upkeep.write_index(table("stored_resources", []), RESOURCE_INDEX, store.root)
