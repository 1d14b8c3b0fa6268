"""Back up a table, verify the backup against its source, and repair it by copying only the key ranges that differ.

Each key range is a folder of Parquet files, and the store's ``ranges`` property lists them with their lower bounds.
Every run hashes the actual file contents, so it also detects altered rows, missing files and unreadable files.
Repaired ranges are written to new folders and take effect only on commit.

Each run also records the source's digest for every range. A repair never relies on these digests, but they allow the
backup's integrity to be checked if the source is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from portalyard.functions.sql import to_columns, identifier, literals
from portalyard.operators.constraints import ConstraintError
from portalyard.operators.merkle import (
    find_differing_leaves,
    merkle_tree,
    rows_fingerprint,
)
from portalyard.operators.ordering import number_rows
from portalyard.session import held_settings, run_concurrently
from portalyard.sources.store import Store

KEYS_PER_RANGE = 1_000_000

# The list of ranges is sent to every task. As it approaches this length, ranges grow instead of being split.
MAX_RANGES = 100_000

# Small ranges are grouped into shared tasks, since each task needs its own copy of that list.
_SAMPLED_KEYS_PER_TASK = 100_000
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_RUN_COLUMN = "ranges of run"
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": f"{_MICROSECOND_FORMAT}XXX",
    "timestampNTZFormat": _MICROSECOND_FORMAT,
}


def repair_backup(
    source: DataFrame,
    key: Sequence[str],
    location: str,
    keys_per_range: int = KEYS_PER_RANGE,
) -> Store:
    """Sync the backup at ``location`` with ``source``, creating it if needed. The source is never modified.

    The store's ``differences`` table lists the keys that were ``missing``, ``surplus`` or ``altered`` before this run,
    with the ``range_no`` copied for each. A copied range that exceeds ``keys_per_range`` is split. Null and duplicate
    keys are allowed. Raises ``ValueError`` if the schema or key differs from the existing backup's.
    """
    store = Store(source.sparkSession, location)
    table_spec = {"key": list(key), "schema": source.schema.toNullable().toDDL()}
    if store.properties.setdefault("backup", table_spec) != table_spec:
        raise ValueError(
            f"{store.root} is the backup of a table with other columns or another key"
        )
    store.properties.setdefault("ranges", [{"low": "{}", "folder": None}])

    source_df = _with_range_id(source, store)
    backup_df = _read_range_files(store)
    trees = _build_merkle_trees(source_df, backup_df, store)
    stale_ids = find_differing_leaves(*trees)
    _record_digests(store, trees[0], range(len(store.properties["ranges"])))
    is_stale = _range_filter(stale_ids)
    store.write(
        "differences",
        _diff_rows(source_df.filter(is_stale), backup_df.filter(is_stale), key),
    )
    if stale_ids:
        n_keys = _split_ranges(
            store, source_df.filter(is_stale), stale_ids, keys_per_range
        )
        _copy_ranges(store, source, n_keys)
    store.commit()
    return store


def verify_backup(source: DataFrame, location: str) -> list[int]:
    """Return the ids of the ranges where the backup at ``location`` differs from ``source``, without modifying it."""
    store = Store(source.sparkSession, location)
    return find_differing_leaves(
        *_build_merkle_trees(
            _with_range_id(source, store), _read_range_files(store), store
        )
    )


def find_corrupt_ranges(spark: SparkSession, location: str) -> list[int]:
    """Return the ids of the ranges whose files no longer match the source digests recorded at the last repair."""
    store = _open_store_with_digests(spark, location)
    return _find_digest_mismatches(_read_range_files(store), store)


def restore_backup(spark: SparkSession, location: str, out: str) -> Store:
    """Restore a backup to the ``rows`` table of another store, committing only if it matches the source digests."""
    backup = _open_store_with_digests(spark, location)
    store = Store(spark, out)
    restored_df = store.replace("rows", read_backup(spark, location))
    if corrupt_ids := _find_digest_mismatches(
        _with_range_id(restored_df, backup), backup
    ):
        raise ConstraintError(f"the ranges {corrupt_ids} of {backup.root} are damaged")
    store.commit()
    return store


def read_backup(spark: SparkSession, location: str) -> DataFrame:
    """Read a backup without verifying it. Fails on an unreadable file, but does not detect a missing one."""
    return _read_range_files(Store(spark, location), skip_corrupt=False).drop("_leaf")


def _range_filter(range_ids: Sequence[int]) -> str:
    return f"_leaf IN ({', '.join(map(str, range_ids)) or 'NULL'})"


def _key_struct(store: Store) -> Column:
    return F.struct(*map(identifier, store.properties["backup"]["key"]))


def _with_range_id(df: DataFrame, store: Store) -> DataFrame:
    """Add each row's range id as ``_leaf``, by binary search over the lower bounds. The first bound is all null."""
    lower_bounds = [key_range["low"] for key_range in store.properties["ranges"]]
    key = _key_struct(store)
    bounds = F.from_json(
        F.lit(f"[{','.join(lower_bounds)}]"),
        ArrayType(df.select(key).schema[0].dataType),
        _LOSSLESS_JSON_OPTIONS,
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= key, index + step).otherwise(index)

    return df.withColumn("_leaf", F.aggregate(steps, F.lit(0), advance_index))


def _read_range_files(
    store: Store, only: str | None = None, skip_corrupt: bool = True
) -> DataFrame:
    """Read the files of the current ranges, adding the range id as ``_leaf``. ``only`` selects one run's folder."""
    spark = store.spark
    schema = store.properties["backup"]["schema"]
    folders = [
        (key_range["folder"], range_id)
        for range_id, key_range in enumerate(store.properties["ranges"])
        if key_range["folder"]
    ]
    run_folders = (
        [only]
        if only
        else sorted(
            {f"{store.root}/{folder.rpartition('/')[0]}" for folder, _ in folders}
        )
    )
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, ignoreCorruptFiles=skip_corrupt
    )
    with held_settings(
        spark, {_LISTING_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)}
    ):
        df = reader.parquet(
            *(filter(store.exists, run_folders) if skip_corrupt else run_folders)
        )
    with_folder = df.withColumn(
        "_folder",
        F.regexp_extract("_metadata.file_path", "((?:[^/]+/){2}[^/]+)/[^/]+$", 1),
    )
    current_df = with_folder.filter(
        f"_folder IN ({literals(folder for folder, _ in folders) or 'NULL'})"
    )
    range_lookup = spark.createDataFrame(folders, "_folder string, _leaf int")
    return current_df.join(F.broadcast(range_lookup), "_folder").drop("_folder")


def _build_merkle_trees(
    source_df: DataFrame, backup_df: DataFrame, store: Store
) -> list[list[DataFrame]]:
    builders = (
        partial(merkle_tree, df, "_leaf", len(store.properties["ranges"]))
        for df in (source_df, backup_df)
    )
    return run_concurrently(store.spark, *builders)


def _record_digests(
    store: Store, tree: list[DataFrame], range_ids: Sequence[int]
) -> None:
    """Set each given range's ``digest`` from its Merkle tree leaf. The digest of an empty range is null."""
    digests = dict(tree[-1].collect())
    for range_id in range_ids:
        store.properties["ranges"][range_id]["digest"] = digests.get(range_id)


def _open_store_with_digests(spark: SparkSession, location: str) -> Store:
    store = Store(spark, location)
    if "digest" not in store.properties.get("ranges", [{}])[0]:
        raise ValueError(
            f"{store.root} has no backup with digests; a repair writes them"
        )
    return store


def _find_digest_mismatches(df: DataFrame, store: Store) -> list[int]:
    ranges = store.properties["ranges"]
    digests = dict(merkle_tree(df, "_leaf", len(ranges))[-1].collect())
    return [
        range_id
        for range_id, key_range in enumerate(ranges)
        if digests.get(range_id) != key_range["digest"]
    ]


def _diff_rows(
    source_df: DataFrame, backup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    combined = source_df.withColumn("_is_wanted", F.lit(True)).unionByName(
        backup_df.withColumn("_is_wanted", F.lit(False))
    )
    source_hash, backup_hash = (
        rows_fingerprint(source_df.drop("_leaf").schema, side)
        for side in ("_is_wanted", "NOT _is_wanted")
    )
    difference_expr = f"""CASE
        WHEN every(_is_wanted) THEN 'missing'
        WHEN NOT any(_is_wanted) THEN 'surplus'
        WHEN {source_hash} != {backup_hash} THEN 'altered'
    END AS difference"""
    compared = combined.groupBy(
        *to_columns(*map(identifier, key), "bigint(_leaf) AS range_no")
    ).agg(F.expr(difference_expr))
    return compared.filter("difference IS NOT NULL")


def _split_ranges(
    store: Store, stale_df: DataFrame, stale_ids: Sequence[int], keys_per_range: int
) -> int:
    """Replace the stale ranges with ranges of bounded size that have no folder yet, and return their key count."""
    ranges = store.properties["ranges"]
    subranges = defaultdict(list)
    keys = number_rows(
        stale_df.select("_leaf", _key_struct(store).alias("key")).distinct(),
        ["key"],
        ["_leaf"],
    )
    n_keys = keys.count()
    range_size = max(keys_per_range, n_keys // max(1, MAX_RANGES - len(ranges)) + 1)
    split_points = keys.filter(f"i > 0 AND i % {range_size:d} = 0").select(
        "_leaf", "i", F.to_json("key", _LOSSLESS_JSON_OPTIONS)
    )
    for range_id, _, low in sorted(
        [
            *((range_id, 0, ranges[range_id]["low"]) for range_id in stale_ids),
            *split_points.collect(),
        ]
    ):
        subranges[range_id].append({"low": low, "folder": None})
    store.properties["ranges"] = [
        subrange
        for range_id, key_range in enumerate(ranges)
        for subrange in subranges[range_id] or [key_range]
    ]
    return n_keys


def _copy_ranges(store: Store, source: DataFrame, n_keys: int) -> None:
    """Write the ranges that have no folder yet, and verify the written files against the source."""
    ranges = store.properties["ranges"]
    run_folder = store.spare_folder("_tables", f"{_RUN_COLUMN} {store.version + 1}")
    range_ids = [
        range_id
        for range_id, key_range in enumerate(ranges)
        if key_range["folder"] is None
    ]
    source_df = _with_range_id(source, store).filter(_range_filter(range_ids))
    n_tasks = min(
        len(range_ids),
        max(
            store.spark.sparkContext.defaultParallelism,
            n_keys // _SAMPLED_KEYS_PER_TASK,
        ),
    )
    source_df.repartition(n_tasks, "_leaf").sortWithinPartitions(
        "_leaf", _key_struct(store)
    ).write.parquet(run_folder, None, "_leaf")
    for range_id in range_ids:
        ranges[range_id][
            "folder"
        ] = f"{run_folder.removeprefix(f'{store.root}/')}/_leaf={range_id}"
    trees = _build_merkle_trees(
        source_df, _read_range_files(store, only=run_folder), store
    )
    if failed_ids := find_differing_leaves(*trees):
        raise ConstraintError(
            f"the ranges {failed_ids} did not copy; the source may have changed meanwhile"
        )
    _record_digests(store, trees[0], range_ids)

    active_folders = {key_range["folder"].rpartition("/")[0] for key_range in ranges}
    for purpose, folder in list(store.properties["spare_folders"].items()):
        if purpose.startswith(_RUN_COLUMN) and folder not in active_folders:
            del store.properties["spare_folders"][purpose]
