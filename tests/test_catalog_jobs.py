"""Tests for the output, failure recovery and idempotency of the catalog jobs."""

import json
from datetime import date

import pytest

from portalyard.jobs import backup, catalog, ingest, load, merge, typed_tables, upkeep
from portalyard.jobs.search import search_catalog, search_catalog_resources
from portalyard.operators.catalog.listings import catalog_manifest
from portalyard.operators.catalog.resources import FLAT_VIEWS
from portalyard.operators.constraints import ConstraintError
from portalyard.operators.search import index, lookup
from portalyard.sources.namespace import list_table_names, generate_unique_namespace
from portalyard.sources.store import Store
from tests.brute_force import loading as expected_loading
from tests.brute_force import search as expected_search
from tests.brute_force.terms import sha1
from tests.comparing import assert_rows, rows_of
from tests.odd_rows import make_catalog_file, envelope, write_files, records, rows

LOTS_ENVELOPE = envelope(
    "aaaa-0001",
    "a",
    [("Lot Area", "Number", "Area (SqFt)"), ("Note", "Text", None)],
    name="Lots",
)
WELLS_ENVELOPE = envelope(
    "aaaa-0002", "b", [("Depth", "Number", "Water depth, not sqft")], name="Wells"
)


def make_stored_resource_rows(*envelopes):
    return rows(
        "stored_resources",
        *(
            (e["resource"]["id"], e["metadata"]["domain"], json.dumps(e))
            for e in envelopes
        ),
    )


def test_blob_upsert_applies_only_newer_changed_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def upsert_blobs(files):
        files_df = spark.createDataFrame(
            [(f"{name}.json", *rest) for name, *rest in files],
            ["path", "mtime", "content"],
        )
        ingest.stage_blobs(store, ingest.Crawl.of_table(files_df))
        return store.read("blobs").selectExpr(
            "replace(path, '.json')", "mtime", "blob", "blob_checksum"
        )

    stored = [
        (path, 10, b"x")
        for path in (
            "changed",
            "touched",
            "same time",
            "older",
            "deleted",
            "unreadable",
        )
    ]
    on_disk = [
        ("new", 10, b"y"),
        ("time 0", 0, b"y"),
        ("changed", 20, b"y"),
        ("touched", 20, b"x"),
    ]
    on_disk += [("same time", 10, b"y"), ("older", 5, b"y"), ("unreadable", 20, None)]
    upsert_blobs(stored)
    expected = [("new", 10, b"y"), ("changed", 20, b"y"), *stored[1:]]
    for _ in range(2):
        assert_rows(
            upsert_blobs(on_disk), [(*file, sha1(file[-1])) for file in expected]
        )


def test_folder_ingest_reads_only_newer_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "metadata", {"a/a.json": b"1", "b.json": b"1"}, mtime=10
    )
    output_path = str(tmp_path / "out")
    assert_rows(
        ingest.ingest_folder(spark, folder, output_path, recursive=False)
        .read("blobs")
        .select("path"),
        [("b.json",)],
    )
    write_files(
        tmp_path / "metadata", {"b.json": b"changed behind the same time"}, mtime=10
    )

    crawl = ingest.Crawl.of_folder(spark, folder)
    requested_paths = []

    def read_spy(selected_df):
        requested_paths.extend(row.path for row in selected_df.collect())
        return crawl.read(selected_df)

    store = Store(spark, output_path)
    files_df = ingest.stage_blobs(store, ingest.Crawl(crawl.listing, read_spy))
    assert requested_paths == ["a/a.json"]
    assert_rows(files_df.select("path", "content"), [("a/a.json", b"1")])
    assert_rows(
        store.read("blobs").select("path", "blob"),
        [("a/a.json", b"1"), ("b.json", b"1")],
    )


def test_ingest_resumes_after_last_committed_crawl(
    spark, table, odd, tmp_path, stop_at_commit
):
    crawls_df = table("crawl_files", odd.tables["crawl_files"])
    with stop_at_commit(3):
        ingest.ingest_crawls(crawls_df, str(tmp_path))
    assert Store(spark, str(tmp_path)).properties == {"last_crawl": 2}
    for _ in range(2):
        store = ingest.ingest_crawls(crawls_df, str(tmp_path))
    assert store.version == 4
    blobs_df = store.read("blobs").selectExpr(
        "path", "mtime", "blob_checksum", "length(blob)", "crawl_no"
    )
    assert_rows(blobs_df, expected_loading.catalog_blob_upsert(odd.tables))


def test_loading_folder_into_namespace_is_idempotent(spark, tmp_path, stop_at_commit):
    files = {
        "a/a.json": make_catalog_file(LOTS_ENVELOPE, None),
        "b/b.json": make_catalog_file(WELLS_ENVELOPE, LOTS_ENVELOPE),
        "c/c.json": b"{",
    }
    crawl = ingest.Crawl.of_folder(spark, write_files(tmp_path / "in", files))
    output_path = str(tmp_path / "out")
    namespace = generate_unique_namespace("test")
    with stop_at_commit(1):
        load.load_catalog(crawl, output_path, namespace)
    assert not spark.catalog.databaseExists(namespace)

    for _ in range(2):
        store = load.load_catalog(crawl, output_path, namespace)
    tables = [
        "column_index",
        "columns",
        "domains",
        "quarantine",
        "resource_index",
        "resources",
    ]
    assert list_table_names(spark, namespace) == sorted([*tables, *FLAT_VIEWS])
    resources_df = spark.table(f"{namespace}.resources")
    assert_rows(
        resources_df.select("resource_id", "domain"),
        [("aaaa-0001", "a"), ("aaaa-0002", "b")],
    )
    reasons = [
        ("bad_json",),
        ("missing_description",),
        ("missing_id",),
        ("repeated_id",),
    ]
    assert_rows(spark.table(f"{namespace}.quarantine").select("reason"), reasons)

    def search(query, **options):
        return search_catalog(store, query, **options).select(
            "resource_name", "highlighted"
        )

    assert_rows(search("SQFT", limit=1), [("Lots", "Area (<b>SqFt</b>)")])
    assert_rows(
        search("sqft water", markers=("[", "]")),
        [("Wells", "[Water] depth, not [sqft]")],
    )
    assert_rows(search("lot", field="field_name"), [("Lots", "<b>lot</b>_area")])
    assert_rows(search("?!"), [])
    assert_rows(
        search_catalog_resources(store, "wells"),
        [("aaaa-0002", "b", "<b>Wells</b>", None, 1)],
    )


def test_strict_load_publishes_nothing_if_any_row_is_rejected(spark, table, tmp_path):
    def run_strict_load(mtime, *envelopes):
        files_df = table(
            "crawl_files",
            rows("crawl_files", ("a.json", 1, mtime, make_catalog_file(*envelopes))),
        )
        load.load_catalog(
            ingest.Crawl.of_table(files_df), str(tmp_path), strict=True, indexes=()
        )

    run_strict_load(1, WELLS_ENVELOPE)
    with pytest.raises(
        ConstraintError,
        match=r"column: missing_description \(1\); entry: repeated_id \(1\)",
    ):
        run_strict_load(2, WELLS_ENVELOPE, LOTS_ENVELOPE, LOTS_ENVELOPE)
    assert_rows(
        Store(spark, str(tmp_path)).read("resources").select("name"), [("Wells",)]
    )


def test_manifest_paginates_large_portals(spark):
    listings_df = spark.createDataFrame(
        [(1, 0, "a", 5), (1, 1, "b", 2)],
        "list_id int, pos int, domain string, count bigint",
    )
    pages = [
        ("a", 0, 2, "a/a.json"),
        ("a", 2, 2, "a/a.2.json"),
        ("a", 4, 1, "a/a.4.json"),
        ("b", 0, 2, "b/b.json"),
    ]
    expected = [
        (domain, limit, f"u?domains={domain}&offset={offset}&limit={limit}", target)
        for domain, offset, limit, target in pages
    ]
    assert_rows(catalog_manifest(listings_df, "u", page_size=2), expected)


def test_merge_replaces_all_resource_columns_and_is_idempotent(table, tmp_path):
    store = catalog.store_catalog(
        table(
            "stored_resources", make_stored_resource_rows(LOTS_ENVELOPE, WELLS_ENVELOPE)
        ),
        str(tmp_path),
    )
    fewer_columns = envelope("aaaa-0001", "moved", [("Note", "Text", "")])
    no_columns = envelope("aaaa-0002", "b")
    new_resource = envelope("aaaa-0003", "b", [("Id", "Text", "")])
    crawl = [
        (
            "a.json",
            1,
            1,
            make_catalog_file(fewer_columns, no_columns, new_resource, {}),
        ),
        ("b.json", 1, 1, b"\xff"),
    ]
    files_df = table("crawl_files", rows("crawl_files", *crawl))
    for expected_actions in (["inserted", "updated", "updated"], ["unchanged"] * 3):
        assert (
            sorted(
                row.action
                for row in merge.merge_crawl(
                    store, files_df, keep_domains=True
                ).collect()
            )
            == expected_actions
        )
        assert_rows(
            store.read("columns").select("resource_id", "name"),
            [("aaaa-0001", "Note"), ("aaaa-0003", "Id")],
        )
        assert_rows(store.read("domains"), [("a", 0), ("b", 2), ("moved", 1)])
        rejected_df = store.read("quarantine").select("path", "pos", "reason")
        assert_rows(
            rejected_df, [("a.json", 3, "missing_id"), ("b.json", None, "bad_encoding")]
        )


def test_apply_changes_handles_out_of_order_and_replayed_batches(table, odd, tmp_path):
    store = catalog.store_catalog(
        table("stored_resources", odd.tables["stored_resources"]), str(tmp_path)
    )
    first, second, third = upkeep.split_into_batches(
        table("resource_changes", odd.tables["resource_changes"]), 3
    )
    for batch in (third, first, second, first):
        catalog.apply_changes(store, batch)
    assert_rows(
        store.read("resource_index"), expected_search.resource_index_upkeep(odd.tables)
    )
    assert_rows(
        store.read("column_index"), expected_search.column_index_upkeep(odd.tables)
    )


def test_incremental_index_update_matches_full_rebuild(spark, tmp_path):
    def make_resources_df(*tuples):
        return spark.createDataFrame(
            list(tuples), "resource_id string, name string, description string"
        )

    unchanged_row = ("c", "Kept", None)
    updated_row = ("a", "New new", "Water")
    store = Store(spark, str(tmp_path))
    stale_keys_df = spark.createDataFrame([("a",), ("b",)], "resource_id string")
    for upserts_df in (
        make_resources_df(("a", "Old", "Water"), ("b", "Gone", "Water"), unchanged_row),
        make_resources_df(updated_row),
    ):
        upkeep.update_index(store, index.RESOURCE_INDEX, upserts_df, stale_keys_df)
    index_df = store.read("resource_index")
    assert_rows(
        index_df,
        rows_of(
            index.build_index(
                make_resources_df(unchanged_row, updated_row), index.RESOURCE_INDEX
            )
        ),
    )
    assert_rows(lookup.match(index_df, ["resource_id"], "new WATER"), [("a",)])
    assert_rows(lookup.match(index_df, ["resource_id"], "water", field="name"), [])


def test_second_backup_replaces_first(spark, tmp_path):
    source_ns = generate_unique_namespace("test")
    backup_ns = generate_unique_namespace("test")
    destination = str(tmp_path / "back up")
    spark.sql(f"CREATE NAMESPACE {source_ns}")
    for name in ("kept", "dropped"):
        spark.range(2).write.saveAsTable(f"{source_ns}.{name}")
    backup.copy_schema(spark, source_ns, destination)
    backup.attach_backup(spark, destination, backup_ns)

    spark.sql(f"DROP TABLE {source_ns}.dropped")
    spark.sql(f"INSERT INTO {source_ns}.kept VALUES (1)")
    assert_rows(spark.table(f"{backup_ns}.dropped"), [(0,), (1,)])
    backup.copy_schema(spark, source_ns, destination)
    backup.attach_backup(spark, destination, backup_ns)
    assert_rows(
        backup.describe_namespace(spark, backup_ns), [("kept", ["id"], 3, 0, 0)]
    )
    assert_rows(
        spark.table(f"{backup_ns}.kept"), rows_of(spark.table(f"{source_ns}.kept"))
    )


def test_creates_empty_tables_from_definitions(spark, table, tmp_path):
    schema = generate_unique_namespace("test")
    colliding_envelope = envelope(
        "aaaa-0003",
        "a",
        [("Day", "Calendar date", ""), ("DAY", "Date", ""), (None, "URL", "")],
    )
    resources_df = table(
        "stored_resources",
        make_stored_resource_rows(
            LOTS_ENVELOPE,
            WELLS_ENVELOPE,
            colliding_envelope,
            envelope("aaaa-0004", "a"),
        ),
    )
    for _ in range(2):
        store = typed_tables.define_tables(
            resources_df,
            table("schema_routes", rows("schema_routes", ("a", schema))),
            str(tmp_path),
        )
        assert typed_tables.recreate_tables(store, schema) == 2
    assert store.read("definitions").count() == 4
    assert list_table_names(spark, schema) == ["r_aaaa_0001", "r_aaaa_0003"]
    column_metadata = [
        (c.name, c.dataType, c.description)
        for c in spark.catalog.listColumns(f"{schema}.r_aaaa_0001")
    ]
    assert column_metadata == [
        ("lot_area", "bigint", "Area (SqFt)"),
        ("note", "string", None),
    ]
    positional_df = spark.table(f"{schema}.r_aaaa_0003")
    assert positional_df.dtypes == [
        ("f_1_day", "date"),
        ("f_2_day", "timestamp_ntz"),
        ("f_3_", "string"),
    ]
    assert positional_df.count() == 0


def test_loaded_dataset_has_typed_columns_and_is_overwritten_by_new_download(
    spark, table, tmp_path
):
    sales = envelope(
        "aaaa-0001",
        "a",
        [("Price", "Number", "In crowns"), ("Sold On", "Calendar date", "")],
    )
    resources_df = table(
        "stored_resources", make_stored_resource_rows(sales, WELLS_ENVELOPE)
    )

    def load_downloads(*downloads):
        return typed_tables.load_typed_tables(
            table("dataset_records", sum(downloads, [])), resources_df, str(tmp_path)
        )

    load_downloads(
        records("a/aaaa-0001.csv", "price", "1", "x"),
        records("b/aaaa-0002.csv", "depth", "7"),
    )
    store = load_downloads(
        records(
            "a/aaaa-0001.csv",
            "sold_on,PRICE,by",
            "2020-02-29, 2.5,me",
            "2021-02-29,free,",
            ",,",
        )
    )
    typed_df = typed_tables.open_typed_table(store, "a/aaaa-0001.csv")
    assert typed_df.dtypes == [
        ("sold_on", "date"),
        ("PRICE", "double"),
        ("by", "string"),
    ]
    assert typed_df.schema["PRICE"].metadata == {"comment": "In crowns"}
    assert_rows(typed_df, [(date(2020, 2, 29), 2.5, "me"), (None, None, None)])
    assert_rows(
        store.read("quarantine").select("record_no", "cid", "value"),
        [(2, 0, "2021-02-29"), (2, 1, "free")],
    )

    namespace = generate_unique_namespace("test")
    typed_tables.materialize_table(store, "b/aaaa-0002.csv", namespace, "wells")
    assert_rows(spark.table(f"{namespace}.wells"), [(7.0,)])
