"""End-to-end tests of the CLI commands, from input directories to printed output."""

import json

import pytest

from portalyard.cli import main, get_builtin_queries
from portalyard.sources.namespace import list_table_names, generate_unique_namespace
from tests.odd_rows import make_catalog_file, envelope, write_files


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_queries_lists_every_query_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("queries").splitlines())
    assert descriptions.keys() == get_builtin_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_prints_or_saves_results(run, odd, tmp_path):
    assert "<b>sqft</b>" in run("--rows", 99, "query", "search_columns", odd.folder)
    run("query", "portal_overview", odd.folder, "--out", tmp_path)
    assert "n_tabular" in run("show", tmp_path, "portal_overview")
    with pytest.raises(SystemExit, match="no query nothing"):
        run("query", "nothing", odd.folder)


def test_harvest_load_search_and_backup(spark, run, tmp_path):
    lists_dir = write_files(
        tmp_path / "lists", {"1.json": b'{"results": [{"domain": "a", "count": 1}]}'}
    )
    resource = envelope("aaaa-0001", "a", [("Area", "Number", "In sqft")])
    mirror = write_files(tmp_path / "mirror", {"a/a.json": make_catalog_file(resource)})
    run(
        "harvest",
        lists_dir,
        "https://catalog.example",
        tmp_path / "crawl",
        tmp_path / "harvest",
        "--mirror",
        mirror,
    )
    run("load", tmp_path / "crawl", tmp_path / "catalog", "--strict")
    assert "In *sqft*" in run(
        "search", tmp_path / "catalog", "SQFT", "--before", "*", "--after", "*"
    )

    namespace = generate_unique_namespace("test")
    backup_namespace = generate_unique_namespace("test")
    run(
        "load-listed",
        lists_dir,
        tmp_path / "crawl",
        tmp_path / "listed",
        "--namespace",
        namespace,
    )
    run("backup", namespace, tmp_path / "backup", "--attach-as", backup_namespace)
    assert list_table_names(spark, backup_namespace) == [
        "columns",
        "domains",
        "quarantine",
        "resources",
    ]
    assert (
        json.loads(spark.table(f"{backup_namespace}.resources").first().envelope)
        == resource
    )
    assert spark.table(
        f"{backup_namespace}.domains"
    ).first().payload == make_catalog_file(resource)


def test_map_query_and_profile_downloads(run, tmp_path):
    downloads = write_files(
        tmp_path / "downloads", {"a/aaaa-0001.csv": b"Area,Use\n1.5,Shop\n"}
    )
    run("map", downloads, tmp_path / "out")
    assert "Shop" in run("open", tmp_path / "out", "vsv_aaaa-0001")
    assert "3.0" in run(
        "sql", tmp_path / "out", "SELECT 2 * Area.number FROM `vsv_aaaa-0001`"
    )
    assert "profile, quarantine, registry" in run(
        "profile", downloads, tmp_path / "out", "--columns", 2
    )
    assert "real,text" in run("show", tmp_path / "out", "profile")


def test_follow_changes_maintains_indexes(run, odd, tmp_path):
    first_output = run("follow", "changes", odd.folder, tmp_path)
    assert (
        "applied_changes, column_index, columns, domains, quarantine, resource_index, resources"
        in first_output
    )
    assert run("follow", "changes", odd.folder, tmp_path) == first_output


def test_load_merge_and_apply_share_one_catalog(run, empty, tmp_path):
    def write_crawl(name):
        resource = envelope(
            "aaaa-0001", "a", [("Area", "Number", "In sqft")], name=name
        )
        return write_files(tmp_path / name, {"a/a.json": make_catalog_file(resource)})

    with pytest.raises(SystemExit, match="no catalog"):
        run("merge", write_crawl("Lots"), tmp_path / "catalog")
    run("load", write_crawl("Lots"), tmp_path / "catalog")
    assert "updated" in run("merge", write_crawl("Plots"), tmp_path / "catalog")
    run("apply", f"{empty.folder}/resource_changes.parquet", tmp_path / "catalog")
    assert "Plots" in run("search", tmp_path / "catalog", "sqft")
    assert "score" in run(
        "answer",
        tmp_path / "catalog",
        f"{empty.folder}/search_requests.parquet",
        "--kind",
        "ranked",
    )


def test_imported_crawls_can_be_queried(run, tmp_path):
    for crawl_no, content in enumerate([b"{}", b"[]"], 1):
        folder = write_files(
            tmp_path / "downloads",
            {"a/a.json": content, "a/aaaa-0001.csv": b"x"},
            mtime=5,
        )
        output = run(
            "import", "crawl_files", folder, tmp_path / "data", "--crawl-no", crawl_no
        )
    assert output == "crawl_files has 4 rows\n"
    assert "false|rewritten" in run("query", "changed_files", tmp_path / "data")


@pytest.mark.parametrize(
    "command, inputs, printed",
    [
        ("manifest", ["domain_lists.parquet", "service"], "manifest, quarantine"),
        ("links", ["notebooks.parquet", "host"], "manifest, quarantine"),
        (
            "link-report",
            ["notebooks.parquet", "dataset_records.parquet"],
            "missing, report",
        ),
        ("ingest", ["crawl_files.parquet"], "blobs"),
        ("archive", ["crawl_files.parquet"], "files, pieces"),
        ("repair-backup", ["stored_resources.parquet"], "difference"),
        ("json-drift", [""], "is_breaking"),
        ("clean", ["dataset_records.parquet"], "grounds"),
        (
            "decode",
            ["codebook_docs.parquet", "dataset_records.parquet"],
            "codes, decoded",
        ),
        ("store", ["stored_resources.parquet"], "resource_index"),
        (
            "refresh",
            [
                "dataset_records.parquet",
                "stored_resources.parquet",
                "crawl_files.parquet",
            ],
            "manifest, plan",
        ),
        (
            "define-tables",
            ["stored_resources.parquet", "schema_routes.parquet"],
            "definitions",
        ),
        (
            "load-tables",
            ["dataset_records.parquet", "stored_resources.parquet"],
            "converted, datasets, quarantine",
        ),
        ("export", ["dataset_records.parquet"], "_exports"),
        ("layouts", ["layout_docs.parquet"], "boxes, fonts, pages, quarantine"),
        (
            "code-lists",
            ["codebook_docs.parquet", "dataset_records.parquet"],
            "codes, quarantine",
        ),
        ("train-categories", ["stored_resources.parquet"], "accuracy"),
        (
            "train-types",
            ["dataset_records.parquet", "stored_resources.parquet"],
            "accuracy",
        ),
    ],
)
def test_commands_accept_tables_as_input(
    run, empty, tmp_path, command, inputs, printed
):
    assert printed in run(
        command, *(f"{empty.folder}/{name}" for name in inputs), tmp_path
    )


def test_archive_restore_and_dialect_detection(run, odd, tmp_path):
    files = {
        "a/a.json": make_catalog_file(envelope("aaaa-0001")),
        "table": b"a;b\n1;2\n",
        "notes": b"one column\n",
    }
    downloads = write_files(tmp_path / "downloads", files)
    run("archive", downloads, tmp_path / "archive", "--crawl-no", 7)
    assert (
        run("restore", tmp_path / "archive", tmp_path / "restored", "--crawl-no", 7)
        == "1 files restored\n"
    )
    assert (tmp_path / "restored/a/a.json").read_bytes() == files["a/a.json"]
    detect_output = run("detect", downloads, tmp_path / "dialects")
    assert "notes|no_delimiter_fits" in detect_output and "table" not in detect_output
    assert "the tables lags" in run("follow", "lags", odd.folder, tmp_path / "lags")


def test_archive_backup_and_mapping_maintenance_commands(run, odd, tmp_path):
    downloads = write_files(
        tmp_path / "downloads", {"a/a.json": b"{}", "a/aaaa-0001.csv": b"x\n1\n"}
    )
    run("archive", downloads, tmp_path / "archive")
    assert "a.json" not in run(
        "check-archive", tmp_path / "archive", "--mend-from", downloads
    )
    assert run("expire", tmp_path / "archive", 1) == "0 bytes of pieces expired\n"

    run("repair-backup", f"{odd.folder}/stored_resources.parquet", tmp_path / "backup")
    assert "the tables rows" in run(
        "restore-backup", tmp_path / "backup", tmp_path / "restored"
    )

    run("map", downloads, tmp_path / "mapped")
    (tmp_path / "downloads/a/aaaa-0001.csv").unlink()
    assert "gone" in run("check-map", downloads, tmp_path / "mapped")
    run("map", downloads, tmp_path / "mapped", "--forget-gone")
    assert "gone" not in run("check-map", downloads, tmp_path / "mapped")


def test_normalize_with_clean_flag_writes_audit_table(run, empty, tmp_path):
    output = run(
        "normalize", f"{empty.folder}/dataset_records.parquet", tmp_path, "--clean"
    )
    assert {"audit", "records", "tables"} <= set(
        output.strip().partition("with the tables ")[2].split(", ")
    )
