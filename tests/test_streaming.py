"""Streaming results are independent of row order and batching, and remain correct after a crash and restart."""

import json
import random
from contextlib import nullcontext
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from portalyard.jobs.catalog import store_catalog
from portalyard.operators.catalog.envelopes import with_members
from portalyard.operators.joins import read_pruned_by_keys
from portalyard.session import run_concurrently
from portalyard.sources.inputs import read_input, stream_input
from portalyard.sources.scratch import materialize, get_run_folder
from portalyard.sources.store import Store
from portalyard.streaming import catalog, lag, profile
from portalyard.streaming.feeds import (
    process_available_batches,
    follow,
    merge_into,
    make_sum_combiner,
)
from tests.brute_force import feeds as expected
from tests.comparing import assert_rows
from tests.odd_rows import SCHEMAS, make_catalog_file, envelope, rows


def write_feed_file(folder, table_name, file_index, new_rows):
    (folder / f"{table_name}.parquet").mkdir(exist_ok=True)
    arrow_table = pa.Table.from_pylist(new_rows, pa.schema(SCHEMAS[table_name]))
    pq.write_table(
        arrow_table, folder / f"{table_name}.parquet" / f"{file_index}.parquet"
    )


@pytest.fixture
def run_roughly(spark, odd, tmp_path, monkeypatch):
    """Stream a table in random order as three batches, crashing after the second is committed to force a replay."""
    monkeypatch.setattr("portalyard.sources.store.BUCKET_BYTES", 600)

    def run(table_name, merge_batch):
        shuffled_rows = random.Random(7).sample(
            odd.tables[table_name], len(odd.tables[table_name])
        )

        def write_batch(batch_index):
            write_feed_file(
                tmp_path, table_name, batch_index, shuffled_rows[batch_index::3]
            )

        store_versions = []

        def merge_then_crash(store, batch_df):
            merge_batch(store, batch_df)
            store_versions.append(store.version)
            if len(store_versions) == 2:
                raise RuntimeError("crashed on purpose")

        stream_df = stream_input(spark, str(tmp_path), table_name, files_per_batch=1)
        write_batch(0)
        write_batch(1)
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            process_available_batches(
                stream_df, str(tmp_path / "out"), merge_then_crash
            )
        write_batch(2)
        store = process_available_batches(
            stream_df, str(tmp_path / "out"), merge_then_crash
        )
        assert len(store_versions) == 4
        return store

    return run


def test_ingests_catalog_files(run_roughly, odd):
    store = run_roughly("crawl_files", catalog.ingest_files)
    assert_rows(
        store.read("resources").drop("pos"), expected.stream_catalog_ingest(odd.tables)
    )
    quarantined_df = store.read("quarantine").filter(
        "crawl_no = 9 AND path = 'bad/3.json'"
    )
    assert_rows(quarantined_df, [(9, "bad/3.json", "bad_encoding")])


def test_applies_resource_changes(spark, run_roughly, odd, tmp_path):
    store_catalog(
        read_input(spark, odd.folder, "stored_resources"),
        str(tmp_path / "out"),
        indexes=(),
    )
    resources_df = with_members(
        run_roughly("resource_changes", catalog.apply_change_batch).read("resources"),
        "n_columns",
    )
    actual_df = resources_df.select(
        "resource_id", "domain", "name", "description", "n_columns", "change_id"
    )
    assert_rows(actual_df, expected.stream_catalog_changes(odd.tables))


def test_generates_search_alerts(spark, run_roughly, odd):
    store = run_roughly(
        "resource_changes",
        catalog.make_alert_merger(read_input(spark, odd.folder, "search_requests")),
    )
    assert_rows(store.read("alerts"), expected.stream_search_alerts(odd.tables))


def test_counts_daily_changes(run_roughly, odd):
    store = run_roughly("resource_changes", catalog.count_changes)
    assert_rows(store.read("daily_counts"), expected.stream_change_counts(odd.tables))


def test_profiles_record_types(run_roughly, odd):
    store = run_roughly("dataset_records", profile.count_cell_types)
    assert_rows(profile.type_profile(store), expected.stream_type_profile(odd.tables))


def test_stream_without_input_files_produces_empty_tables(spark, tmp_path):
    stream_df = stream_input(spark, str(tmp_path), "resource_changes")
    assert_rows(
        process_available_batches(
            stream_df, str(tmp_path / "out"), catalog.count_changes
        ).read("daily_counts"),
        [],
    )


def test_matches_changes_to_crawls_across_restarts_with_late_data_on_either_side(
    spark, tmp_path
):
    rng, seconds_per_day = random.Random(8), 86_400

    def make_envelope(resource_id):
        return envelope(
            resource_id,
            updatedAt=rng.choice(
                [None, *(f"2024-02-01T10:00:00.{n}Z" for n in range(9))]
            ),
        )

    def make_change_row(change_id, resource_id):
        event_time = datetime.fromtimestamp(
            rng.randrange(-3, 14) * 10 * seconds_per_day + rng.choice([0, 0.5, 1]), UTC
        )
        return (
            change_id,
            resource_id,
            None,
            rng.choice(["insert", "update", "delete"]),
            event_time,
            json.dumps(make_envelope(resource_id)),
        )

    def make_crawl_row(path, crawl_no):
        return (
            path,
            crawl_no,
            rng.randrange(10) * 10 * seconds_per_day,
            make_catalog_file(*map(make_envelope, rng.choices("abcdef", k=3))),
        )

    tables = {
        "resource_changes": rows(
            "resource_changes",
            *(make_change_row(n, rng.choice("aaaabcdeg")) for n in range(150)),
        ),
        "crawl_files": rows(
            "crawl_files",
            *(make_crawl_row(f"{name}.json", n) for name in "xyz" for n in range(4)),
        ),
    }
    stream_df = lag.match_changes_to_crawls(
        *(stream_input(spark, str(tmp_path), name) for name in tables)
    )
    store_versions = []

    def merge_then_crash(store, batch_df):
        lag.keep_first_sightings(store, batch_df)
        store_versions.append(store.version)
        if len(store_versions) == 2:
            raise RuntimeError("crashed on purpose")

    for batch_index in range(3):
        for name, table_rows in tables.items():
            write_feed_file(
                tmp_path, name, batch_index, table_rows[batch_index::3] + table_rows[:1]
            )
        with (
            pytest.raises(StreamingQueryException)
            if batch_index == 1
            else nullcontext()
        ):
            store = process_available_batches(
                stream_df, str(tmp_path / "out"), merge_then_crash
            )
    expected_rows = expected.stream_crawl_lag(tables)
    assert len(store_versions) == 4 and {row[2] for row in expected_rows} == {
        "seen",
        "unconfirmed",
        "uncrawled",
    }
    assert {0, 30 * seconds_per_day} <= {row[-1] for row in expected_rows}
    assert_rows(store.read("lags"), expected_rows)


def test_scratch_tables_are_cleaned_up_after_each_batch(spark, odd, tmp_path):
    def merge_batch(store, batch_df):
        run_concurrently(store.spark, lambda: materialize(batch_df))
        scratch_table_counts.append(
            len(set(Path(get_run_folder(spark)).iterdir()) - initial_paths)
        )

    for file_index in range(30):
        write_feed_file(
            tmp_path,
            "resource_changes",
            file_index,
            odd.tables["resource_changes"][file_index : file_index + 1],
        )
    materialize(spark.range(1))
    initial_paths = set(Path(get_run_folder(spark)).iterdir())
    scratch_table_counts = []
    follow(
        stream_input(spark, str(tmp_path), "resource_changes", 1),
        str(tmp_path),
        merge_batch,
    ).awaitTermination()
    assert (
        scratch_table_counts == [1] * 30
        and set(Path(get_run_folder(spark)).iterdir()) == initial_paths
    )


def test_large_batch_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("portalyard.sources.store.BUCKET_BYTES", 16_000)
    store = Store(spark, str(tmp_path))
    state_df = spark.range(50_000).selectExpr("id", "1L AS n")
    merge_into(store, "state", ["id"], state_df, make_sum_combiner("id"))
    updates_df = state_df.filter("pmod(hash(id), 64) = 3")
    assert (
        500
        < updates_df.count()
        <= read_pruned_by_keys(store, "state", updates_df.select("id")).count()
        < 50_000 / 7
    )
    merge_into(store, "state", ["id"], updates_df, make_sum_combiner("id"))
    merge_into(
        store, "state", ["id"], state_df.filter("id < 100"), make_sum_combiner("id")
    )
    store.commit()
    expected_df = state_df.selectExpr(
        "id", "1 + int(pmod(hash(id), 64) = 3) + int(id < 100)"
    )
    assert_rows(Store(spark, str(tmp_path)).read("state"), expected_df.collect())
