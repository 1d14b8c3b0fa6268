"""Tests for the catalog file archive and the range backup. All data corruption here is simulated."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import accumulate, pairwise
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portalyard.functions import chunking
from portalyard.jobs import archive
from portalyard.jobs.ingest import Crawl
from portalyard.jobs.range_backup import (
    find_corrupt_ranges,
    read_backup,
    repair_backup,
    restore_backup,
    verify_backup,
)
from portalyard.operators.constraints import ConstraintError
from portalyard.plans.loading import catalog_blob_archive
from portalyard.sources.store import Store
from tests.brute_force import terms
from tests.comparing import assert_rows, rows_of
from tests.odd_rows import write_files


def split_into_chunks(content, sizes):
    assert (
        sum(sizes) == len(content)
        and all(64 <= size for size in sizes[:-1])
        and max(sizes, default=0) <= 16_384
    )
    return [content[start:end] for start, end in pairwise(accumulate(sizes, initial=0))]


@settings(deadline=None)
@given(st.binary(max_size=100))
def test_rolling_hashes_match_sequential_gear_hash(content):
    states = accumulate(
        content,
        lambda state, byte: (2 * state + int(chunking._GEAR_TABLE[byte])) % 2**32,
        initial=0,
    )
    assert (
        chunking.rolling_hashes(np.frombuffer(content, np.uint8)).tolist()
        == list(states)[1:]
    )


def test_insertion_changes_only_nearby_chunks():
    content = random.Random(0).randbytes(300_000) + bytes(50_000)
    original_chunks = set(split_into_chunks(content, chunking.piece_sizes(content)))
    assert 200 < 300_000 / len(original_chunks) < 400
    for offset in range(0, 300_000, 9973):
        edited = content[:offset] + b"something new" + content[offset:]
        assert (
            sum(
                map(
                    len,
                    set(split_into_chunks(edited, chunking.piece_sizes(edited)))
                    - original_chunks,
                )
            )
            < 3000
        )


@pytest.mark.parametrize("case", ["sample", "odd", "empty"])
def test_archive_restores_all_files_and_deduplicates_chunks(spark, request, case):
    data = request.getfixturevalue(case)
    seen_chunks = set()
    expected = []
    result = catalog_blob_archive(spark, data.folder)
    for file in (
        file
        for files in terms.group_files_by_crawl(data.tables).values()
        for file in files
    ):
        if (
            terms.is_catalog_path(file["path"])
            and (content := file["content"]) is not None
        ):
            sizes = chunking.piece_sizes(content)
            new_chunks = set(split_into_chunks(content, sizes)) - seen_chunks
            seen_chunks |= new_chunks
            metadata = (
                file["path"],
                file["crawl_no"],
                file["mtime"],
                len(content),
                terms.sha1(content),
            )
            expected.append((*metadata, sizes, sum(map(len, new_chunks))))
    assert_rows(result, expected)


def test_folder_crawls_are_archived_idempotently_and_restored_without_source(
    spark, tmp_path, as_if_huge
):
    catalog = json.dumps(
        {"results": [{"id": number**3} for number in range(3000)]}
    ).encode()
    crawls = {
        1: {"a/a.json": catalog, "b.json": b""},
        2: {"a/a.json": b" " + catalog, "c/copy.json": catalog},
    }
    store = Store(spark, str(tmp_path / "archive"))
    for crawl_no in (1, 2, 1):
        archive.archive_crawl(
            store,
            Crawl.of_folder(
                spark, write_files(tmp_path / str(crawl_no), crawls[crawl_no])
            ),
            crawl_no,
        )
    store = Store(spark, store.root)
    restore_dir = tmp_path / "restored"
    assert store.version == 2
    assert (
        len(catalog)
        < store.read("pieces").selectExpr("sum(length(content))").first()[0]
        < 1.03 * len(catalog)
    )
    assert archive.restore_folder(store, 2, str(restore_dir)) == 2
    assert {
        str(file.relative_to(restore_dir)): file.read_bytes()
        for file in restore_dir.rglob("*.json")
    } == crawls[2]

    store.write("pieces", store.read("pieces").offset(5))
    with pytest.raises(ConstraintError, match="does not restore"):
        archive.verify_restored_files(archive.restore_files(store, path="a/a.json"))


@pytest.fixture
def two_crawls(spark, tmp_path):
    """Archive two crawls whose files share some content, and return the store and the files of each crawl."""
    shared, old, new = (random.Random(seed).randbytes(20_000) for seed in range(3))
    crawls = {
        1: {"a.json": shared + old, "empty.json": b""},
        2: {"b.json": shared + new, "c.json": b"{}"},
    }
    store = Store(spark, str(tmp_path / "archive"))
    for crawl_no, files in crawls.items():
        archive.archive_crawl(
            store,
            Crawl.of_folder(spark, write_files(tmp_path / str(crawl_no), files)),
            crawl_no,
        )
    return store, crawls


def assert_restores(store, crawls):
    restored_df = archive.verify_restored_files(
        archive.restore_files(Store(store.spark, store.root))
    )
    expected = [
        (crawl_no, *file)
        for crawl_no, files in crawls.items()
        for file in files.items()
    ]
    assert_rows(restored_df.select("crawl_no", "path", "content"), expected)


def test_corrupt_chunks_are_reported_per_file_and_repaired_from_any_crawl(
    spark, two_crawls, tmp_path, as_if_huge
):
    store, crawls = two_crawls
    assert archive.find_corrupt_files(store).isEmpty()
    shared, *_, old = split_into_chunks(
        crawls[1]["a.json"], chunking.piece_sizes(crawls[1]["a.json"])
    )
    original_rows = rows_of(store.read("pieces"))
    corrupt_rows = [
        (digest, b"altered" if chunk == shared else chunk)
        for digest, chunk in original_rows
        if chunk != old
    ]
    store.write(
        "pieces", spark.createDataFrame(corrupt_rows, "digest binary, content binary")
    )
    assert_rows(
        archive.find_corrupt_files(store),
        [("a.json", 1, 2, len(shared + old)), ("b.json", 2, 1, len(shared))],
    )

    assert (
        archive.repair_archive(store, Crawl.of_folder(spark, str(tmp_path / "2"))) == 1
    )
    assert_rows(archive.find_corrupt_files(store), [("a.json", 1, 1, len(old))])
    assert [
        archive.repair_archive(store, Crawl.of_folder(spark, str(tmp_path / "1")))
        for _ in range(2)
    ] == [1, 0]
    assert_rows(store.read("pieces"), original_rows)
    assert_restores(store, crawls)


def test_expiry_deletes_only_unreferenced_chunks_and_blocks_rearchiving(
    spark, two_crawls, tmp_path, stop_at_commit
):
    store, crawls = two_crawls
    old_chunks, retained_chunks = (
        {
            chunk
            for content in files.values()
            for chunk in split_into_chunks(content, chunking.piece_sizes(content))
        }
        for files in crawls.values()
    )
    with stop_at_commit(3):
        archive.expire_crawls(Store(spark, store.root), keep_from=2)
    assert_restores(store, crawls)
    with pytest.raises(ValueError, match="nothing would be left"):
        archive.expire_crawls(store, keep_from=3)

    assert archive.expire_crawls(store, keep_from=2) == sum(
        map(len, old_chunks - retained_chunks)
    )
    archive.archive_crawl(store, Crawl.of_folder(spark, str(tmp_path / "1")), 1)
    assert_rows(store.read("pieces").select("content"), zip(retained_chunks))
    archive.archive_crawl(store, Crawl.of_folder(spark, str(tmp_path / "1")), 3)
    assert_restores(store, {2: crawls[2], 3: crawls[1]})


def range_folders(store):
    return [
        Path(urlsplit(store.root).path, key_range["folder"])
        for key_range in store.properties["ranges"]
    ]


def test_repair_detects_and_rewrites_only_corrupt_ranges(
    spark, tmp_path, stop_at_commit
):
    source_df = spark.range(400).selectExpr("id", "string(id) AS note")
    location = str(tmp_path)
    original_folders = range_folders(
        repair_backup(source_df, ["id"], location, keys_per_range=10)
    )
    assert len(original_folders) == 40 and verify_backup(source_df, location) == []

    altered_file, unreadable_file, deleted_file = (
        next(original_folders[range_no].glob("part-*")) for range_no in (3, 17, 39)
    )
    arrow_table = pq.ParquetFile(altered_file).read()
    pq.write_table(
        arrow_table.set_column(
            1, "note", [[*arrow_table["note"].to_pylist()[:-1], None]]
        ),
        altered_file,
    )
    altered_file.with_name(f".{altered_file.name}.crc").unlink()
    unreadable_file.write_bytes(b"no Parquet")
    deleted_file.unlink()
    with stop_at_commit(2):
        repair_backup(source_df, ["id"], location, keys_per_range=10)
    assert (
        verify_backup(source_df, location)
        == find_corrupt_ranges(spark, location)
        == [3, 17, 39]
    )

    store = repair_backup(source_df, ["id"], location, keys_per_range=10)
    missing = [
        (key, key // 10, "missing") for key in (*range(170, 180), *range(390, 400))
    ]
    assert_rows(store.read("differences"), [(39, 3, "altered"), *missing])
    assert [
        range_no
        for range_no, folder in enumerate(range_folders(store))
        if folder != original_folders[range_no]
    ] == [3, 17, 39]
    assert_rows(read_backup(spark, location), rows_of(source_df))


def test_backup_splits_oversized_ranges_and_supports_composite_null_and_duplicate_keys(
    spark, tmp_path
):
    def make_df(*numbers):
        start = datetime(2024, 1, 1, tzinfo=UTC)
        rows = [
            (None if n < 2 else "é", start + timedelta(microseconds=n), [n, None])
            for n in numbers
        ]
        return spark.createDataFrame(
            rows, "`a.b` string, at timestamp, values array<int>"
        )

    key_columns = ["a.b", "at"]
    location = str(tmp_path)
    updated_df = make_df(0, 0, 1, 2, *range(6, 20))
    assert (
        len(
            range_folders(
                repair_backup(
                    make_df(*range(9)), key_columns, location, keys_per_range=3
                )
            )
        )
        == 3
    )
    store = repair_backup(updated_df, key_columns, location, keys_per_range=3)
    counts_df = store.read("differences").groupBy("range_no", "difference").count()
    assert_rows(counts_df, [(0, "altered", 1), (1, "surplus", 3), (2, "missing", 11)])
    assert len(range_folders(store)) == 7 and verify_backup(updated_df, location) == []
    assert_rows(read_backup(spark, location), rows_of(updated_df))
    assert sum("_tables" in folder for folder in store.unused_folders()) == 1
    with pytest.raises(ValueError, match="other columns"):
        repair_backup(updated_df.drop("values"), key_columns, location)


def test_backup_is_verified_and_restored_without_source(spark, tmp_path):
    source_df = spark.range(60).selectExpr("id", "string(id) AS note")
    location = str(tmp_path / "backup")
    repair_backup(source_df.filter("id < 30"), ["id"], location, keys_per_range=10)
    updated_df = source_df.filter("id NOT BETWEEN 10 AND 19")
    folders = range_folders(
        repair_backup(updated_df, ["id"], location, keys_per_range=10)
    )
    assert len(folders) == 6 and find_corrupt_ranges(spark, location) == []
    assert_rows(
        restore_backup(spark, location, str(tmp_path / "restored")).read("rows"),
        rows_of(updated_df),
    )

    next(folders[4].glob("part-*")).unlink()
    with pytest.raises(ConstraintError, match=r"ranges \[4\]"):
        restore_backup(spark, location, str(tmp_path / "restored"))
    assert_rows(
        Store(spark, str(tmp_path / "restored")).read("rows"), rows_of(updated_df)
    )
    repair_backup(
        updated_df.filter("id NOT BETWEEN 40 AND 49"),
        ["id"],
        location,
        keys_per_range=10,
    )
    assert find_corrupt_ranges(spark, location) == []
    with pytest.raises(ValueError, match="no backup"):
        find_corrupt_ranges(spark, str(tmp_path / "elsewhere"))
