"""Tests against files on disk: listing, downloading, and reading delimited text in place."""

import io
import json
import os
import random
import urllib.error

import pytest

from portalyard.jobs import datasets, raw_inputs
from portalyard.jobs.harvest import harvest_catalogs
from tests.brute_force import terms
from tests.comparing import assert_rows, rows_of
from tests.odd_rows import write_files, rows


def test_harvest_tolerates_failures_and_resumes_on_rerun(table, tmp_path):
    domain_entries = [
        {"domain": domain, "count": 1} for domain in ("a", "b c#%", "late", "..")
    ]
    responses_df = table(
        "domain_lists",
        rows("domain_lists", (1, json.dumps({"results": domain_entries})), (2, "{")),
    )
    mirror = write_files(
        tmp_path / "mirror", {"a/a.json": b"{}", "b c#%/b c#%.json": b""}
    )
    folder = tmp_path / "downloads"

    def run_harvest():
        store = harvest_catalogs(
            responses_df,
            "https://catalog.example",
            str(folder),
            str(tmp_path / "out"),
            mirror=mirror,
        )
        assert_rows(store.read("quarantine"), [(2, "{", "bad_json")])
        return store.read("downloads").selectExpr(
            "domain", "status", "n_bytes", "checksum", "error IS NULL"
        )

    fetched_rows = [
        ("a", "fetched", 2, terms.sha1(b"{}"), True),
        ("b c#%", "fetched", 0, terms.sha1(b""), True),
    ]
    rejected_row = ("..", "failed", None, None, False)
    assert_rows(
        run_harvest(),
        [*fetched_rows, rejected_row, ("late", "failed", None, None, False)],
    )

    write_files(
        tmp_path / "mirror",
        {"late/late.json": b"[]", "a/a.json": b"must not be requested again"},
    )
    assert_rows(
        run_harvest(),
        [*fetched_rows, rejected_row, ("late", "fetched", 2, terms.sha1(b"[]"), True)],
    )
    saved_files = {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }
    assert saved_files == {
        "a/a.json": b"{}",
        "b c#%/b c#%.json": b"",
        "late/late.json": b"[]",
    }


class FakeResponse(io.BytesIO):
    def __init__(self, body, n_missing_bytes=0):
        super().__init__(body)
        self.length = n_missing_bytes


def test_open_input_reads_document_folders_as_tables(spark, tmp_path):
    files = {
        "b.ipynb": b"{}",
        "a.ipynb": b"\xff",
        "x/abcd-1234.pdf.xml": b"<a/>",
        "y.xml": b"",
        "list.json": b"[]",
    }
    folder = os.path.relpath(write_files(tmp_path, files))
    assert_rows(
        raw_inputs.open_input(spark, "notebooks", folder), [(0, None), (1, "{}")]
    )
    assert_rows(
        raw_inputs.open_input(spark, "layout_docs", folder),
        [(0, "abcd-1234", "<a/>"), (1, None, "")],
    )
    assert_rows(raw_inputs.open_input(spark, "domain_lists", folder), [(0, "[]")])
