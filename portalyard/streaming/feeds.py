"""Helpers for streaming a feed into a store, and the upsert and deduplication steps that all feeds are built from."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from portalyard.functions.sql import to_columns
from portalyard.operators.joins import read_pruned_by_keys
from portalyard.sources.scratch import materialize, scratch_scope
from portalyard.sources.store import Store, with_sort_column

# Merges one micro-batch into the store and commits it.
MergeBatch = Callable[[Store, DataFrame], None]


def follow(
    stream_df: DataFrame,
    store_path: str,
    merge_batch: MergeBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Start merging a stream into the store at ``store_path``, resuming from the last checkpoint.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Without one it stops after processing all
    available data. Each micro-batch's scratch tables are removed once it is merged.
    """

    def merge_in_scratch_scope(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            merge_batch(Store(batch_df.sparkSession, store_path), batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(merge_in_scratch_scope)
        .option("checkpointLocation", f"{store_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def process_available_batches(
    stream_df: DataFrame, store_path: str, merge_batch: MergeBatch
) -> Store:
    """Merge all currently available data into the store. The tables are created even if the stream is empty."""
    spark = stream_df.sparkSession
    follow(stream_df, store_path, merge_batch).awaitTermination()
    store = Store(spark, store_path)
    if not store.names:
        merge_batch(store, spark.createDataFrame([], stream_df.schema))
    return store


def merge_into(
    store: Store,
    table: str,
    key: Sequence[str],
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``combine`` to the new rows and the stored rows with matching keys, and upsert the result.

    ``combine`` must return one row per key. The table is kept sorted and bucketed by its key, so a batch reads only
    the buckets and pages that it affects.
    """
    if table not in store:
        store.write(table, with_sort_column(combine(rows), key[0]))
        return
    new_df = materialize(combine(rows))
    join_condition = to_columns(*(f"stored.{name} <=> new.{name}" for name in key))
    matched_df = (
        read_pruned_by_keys(store, table, new_df.select(*key))
        .alias("stored")
        .join(new_df.alias("new"), join_condition, "semi")
    )
    store.upsert(
        table, with_sort_column(combine(matched_df.unionByName(new_df)), key[0]), key
    )


def deduplicate_deliveries(
    store: Store, batch_df: DataFrame, sequence_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows whose ``sequence_col`` value has not been delivered before in their ``within`` group.

    The ``delivered`` table tracks sequence numbers in a bitmap, 64 per row. It is committed together with the
    caller's output, so each row is counted exactly once.
    """
    key = [*within, "word"]
    bitmap_exprs = [
        f"shiftright({sequence_col}, 6) AS word",
        f"shiftleft(1L, int({sequence_col} & 63)) AS bit",
    ]
    indexed_df = batch_df.distinct().selectExpr("*", *bitmap_exprs)
    keys_df = batch_df.selectExpr(*within, bitmap_exprs[0])
    delivered_df = read_pruned_by_keys(
        store, "delivered", keys_df, indexed_df.selectExpr(*key, "bit AS bits").schema
    )
    new_df = materialize(
        indexed_df.join(delivered_df, key, "left").filter("coalesce(bits, 0) & bit = 0")
    )
    bitmap_df = new_df.groupBy(*key).agg(
        *to_columns("bit_or(bit | coalesce(bits, 0)) AS bits")
    )
    store.upsert("delivered", with_sort_column(bitmap_df, key[0]), key)
    return new_df.select(*batch_df.columns)


def make_sum_combiner(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function for :func:`merge_into` that sums all non-key columns by key."""
    return lambda rows: rows.groupBy(*key).agg(
        *to_columns(
            *(f"sum({name}) AS {name}" for name in rows.columns if name not in key)
        )
    )
