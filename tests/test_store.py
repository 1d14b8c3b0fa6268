from contextlib import ExitStack
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from portalyard.session import held_settings
from portalyard.sources.namespace import (
    attach_store,
    drop_external_table,
    list_table_names,
    generate_unique_namespace,
)
from portalyard.sources.scratch import materialize, new_scratch_folder
from portalyard.sources.store import Store, with_sort_column
from tests.comparing import assert_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "a store"))


def test_writes_are_visible_only_after_commit(reopen, pairs):
    store = reopen()
    store.replace_all(a=pairs(("x", 1)), b=pairs(("y", 2)))
    assert reopen().names == []
    store.commit()
    assert reopen().names == ["a", "b"]


def test_failed_run_preserves_last_committed_version(reopen, pairs):
    store = reopen()
    store.write("a", pairs(("x", 1)))
    store.commit()
    store.write("a", pairs(("x", 2)))
    with pytest.raises(PySparkException):
        store.write("b", pairs(("x", 0)).selectExpr("1 / value AS ratio"))
    assert_rows(reopen().read("a"), [("x", 1)])


def test_upserts_update_insert_and_delete(reopen, pairs):
    store = reopen()
    store.upsert("a", pairs(("x", 1), ("x", 2), ("y", 3), (None, 4), ("z", 5)), ["key"])
    store.upsert("a", pairs(("x", 6), (None, 7), ("w", 8)), ["key"])
    store.upsert("a", pairs(("w", 9)), ["key"], replacing=pairs(("w", 0), ("y", 0)))
    store.commit()
    assert_rows(reopen().read("a"), [("x", 6), (None, 7), ("w", 9), ("z", 5)])
    with pytest.raises(ValueError, match="keyed by"):
        store.upsert("a", pairs(), ["value"])


def test_repeated_upserts_are_compacted_in_sort_order(reopen, pairs, monkeypatch):
    monkeypatch.setattr("portalyard.sources.store.MAX_PARTS", 2)
    store = reopen()
    for value in range(3):
        store.upsert(
            "a",
            with_sort_column(pairs(("x", value), (str(9 - value), value)), "key"),
            ["key"],
        )
    assert store.spark.read.parquet(store.location("a")).collect() == [
        ("7", 2),
        ("8", 1),
        ("9", 0),
        ("x", 2),
    ]


def test_small_upserts_are_merged_without_rewriting_a_large_table(
    reopen, pairs, monkeypatch
):
    monkeypatch.setattr("portalyard.sources.store.MAX_PARTS", 2)
    store = reopen()
    expected = {str(key): key for key in range(5000)}
    base_files = store.replace("a", pairs(*expected.items())).inputFiles()
    for step in range(4):
        store.upsert(
            "a",
            pairs(("100", -step)),
            ["key"],
            replacing=pairs(("100", 0), (str(step), 0)),
        )
        expected["100"] = -step
        del expected[str(step)]
    assert_rows(store.read("a"), expected.items())
    assert set(base_files) < set(store.read("a").inputFiles())
    assert len(store.read("a").inputFiles()) == 3


def test_store_opens_at_latest_version(reopen):
    for version in range(20):
        assert reopen().version == version
        reopen().commit()


def test_conflicting_concurrent_commit_is_rejected(reopen):
    first, second = reopen(), reopen()
    first.commit()
    with pytest.raises(RuntimeError, match="another writer"):
        second.commit()


def test_old_versions_are_reported_and_not_deleted(reopen, pairs):
    store = reopen()
    old_df = store.replace("a", pairs(("x", 1)))
    old_location = store.location("a")
    store.commit()
    store.write("a", pairs(("x", 2)))
    store.commit()
    store.make_folder(f"{store.root}/not ours/keep")
    assert store.unused_folders() == [old_location]
    assert_rows(old_df, [("x", 1)])


def test_tsv_tables_round_trip_special_characters(spark, reopen):
    texts = [
        None,
        "",
        " a ",
        'say "hi"',
        '"',
        "a\tb",
        "a\nb",
        "a\r\nb",
        "a\r",
        "#",
        "\\",
        "null",
        "é🚰",
    ]
    store = reopen()
    store.write(
        "a",
        spark.createDataFrame(list(enumerate(texts)), "i int, text string"),
        as_tsv=True,
    )
    assert_rows(store.read("a"), list(enumerate(texts)))
    assert spark.read.text(store.location("a")).first().value == "i\ttext"


def test_dropping_external_table_keeps_its_files(spark, reopen, pairs):
    store = reopen()
    namespace = generate_unique_namespace("test")
    store.write("a", pairs(("x", 1)))
    attach_store(store, namespace)
    assert_rows(spark.table(f"{namespace}.a"), [("x", 1)])
    drop_external_table(spark, namespace, "a")
    assert list_table_names(spark, namespace) == []
    assert_rows(store.read("a"), [("x", 1)])


def test_managed_table_is_never_replaced(spark, reopen, pairs):
    store = reopen()
    namespace = generate_unique_namespace("test")
    spark.sql(f"CREATE NAMESPACE {namespace}")
    pairs(("precious", 1)).write.saveAsTable(f"{namespace}.a")
    store.write("a", pairs(("x", 1)))
    with pytest.raises(ValueError, match="not an external table"):
        attach_store(store, namespace)
    assert_rows(spark.table(f"{namespace}.a"), [("precious", 1)])


def test_intermediate_results_are_written_to_checkpoint_dir(spark, pairs):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_folder(spark, "x").startswith(checkpoint_dir)
    assert all(
        urlsplit(file).path.startswith(checkpoint_dir)
        for file in materialize(pairs(("x", 1))).inputFiles()
    )


def test_cluster_never_falls_back_to_local_scratch_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session, "x")


def test_config_is_restored_when_last_overlapping_context_exits(spark):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    with ExitStack() as first_context:
        first_context.enter_context(held_settings(spark, {config_key: "true"}))
        with held_settings(spark, {config_key: "true"}):
            first_context.close()
            assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"
