"""Tests for assigning rows to balanced shards."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from portalyard.llm import queries, sharding
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import documents


def assert_contiguous_and_balanced(sharded_rows, n_shards, size_fn):
    slots, sizes = defaultdict(list), Counter()
    for row in sharded_rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += size_fn(row)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    mean_shard_size = sizes.total() / n_shards
    max_row_size = max(map(size_fn, sharded_rows))
    assert all(
        abs(sizes[shard] - mean_shard_size) <= max(0.04 * mean_shard_size, max_row_size)
        for shard in range(n_shards)
    )


def test_skewed_texts_and_duplicate_rows_are_spread_across_shards(spark):
    rng = random.Random(0)
    rows = [(i, "x" * rng.randrange(200) + str(i)) for i in range(2000)]
    rows += [(i, "h" * 100) for i in range(2000, 4000)] + [(None, "r" * 100)] * 2000
    sharded_df = sharding.assign_shards(documents(spark, rows), 8)
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assert_contiguous_and_balanced(
        sharded_df.collect(), 8, lambda row: len(row.text) + 1
    )
    assert rows_of(sharded_df) == rows_of(
        sharding.assign_shards(documents(spark, rows[::-1]).repartition(3), 8)
    )


def test_oversized_ranges_are_split_again_when_sample_is_too_small(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_SAMPLE", 40)
    df = spark.range(3000).selectExpr(
        "if(id < 999, 0, id) AS doc_id", "if(id < 999, NULL, hex(id * id)) AS name"
    )
    sharded_rows = (
        sharding.assign_shards(df, 2, key=F.col("name"), size=F.lit(1))
        .orderBy("shard", "slot")
        .collect()
    )
    assert_contiguous_and_balanced(sharded_rows, 2, lambda row: 1)
    assert [row.name or "" for row in sharded_rows] == sorted(
        row.name or "" for row in sharded_rows
    )


def test_range_and_partition_counts_scale_with_input_size(spark):
    df = spark.range(6000).selectExpr("id AS doc_id", "string(id) AS text")
    sharded_df = sharding.assign_shards(
        df, 2, size=F.lit(1), ranges_per_shard=2, range_size=100
    )
    assert_contiguous_and_balanced(sharded_df.collect(), 2, lambda row: 1)
    assert (
        max(
            Counter(
                partition
                for partition, _ in sharded_df.select(
                    F.spark_partition_id(), "slot"
                ).collect()
            ).values()
        )
        < 700
    )


def test_writes_each_row_once_when_fewer_rows_than_shards(spark, tmp_path):
    sharding.write_shards(
        documents(spark, [(1, None), (2, "é")]), str(tmp_path / "shards"), 8
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        written_df.select("doc_id", "text", "slot"), [(1, None, 0), (2, "é", 0)]
    )


def test_balanced_shards_report_colocates_identical_texts(spark, corpus):
    sharded_df = queries.balanced_shards(spark, corpus.folder)
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for i, text in corpus.documents
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)
    assert_contiguous_and_balanced(sharded_df.collect(), 8, lambda row: row.size)
    assert sharded_df.select("text_crc32", "shard").distinct().count() == len(
        {text for _, text in corpus.documents}
    )
