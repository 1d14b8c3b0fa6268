"""A versioned folder of tables that are committed atomically.

Plain Parquet has no transactions, so data is never modified in place. Every write goes to a new subfolder, and
a commit adds one small version file that lists the subfolders of each table. A job that fails before committing
leaves the last version intact, and rerunning it neither loses nor duplicates rows. This module deletes nothing:
:meth:`Store.unused_folders` lists what a retention job may delete. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portalyard.functions.sql import to_columns, identifier
from portalyard.session import run_concurrently
from portalyard.sources.tsv import read_tsv, write_tsv

# Each upsert writes only its own rows, as a new part of the table. Parts are merged once they exceed this count.
MAX_PARTS = 16

AUXILIARY_FOLDER_KINDS = ("_exports", "_tables")

# Target bucket file size. A large part is hash-bucketed by the lookup key once, on its first key lookup.
BUCKET_BYTES = 4 << 20
_MAX_BUCKETS = 1 << 16

_PART_NAME_PATTERN = re.compile(
    r"v\d+-[0-9a-f]{12}(?:-(?P<n_buckets>\d+)-by-(?P<key>.+))?"
)


# Maps a part's folder to the filter predicate for its scan.
_PartFilter = Callable[[str], Column]


def _match_all_rows(folder: str) -> Column:
    return F.lit(True)


def with_sort_column(rows: DataFrame, name: str) -> DataFrame:
    """Sort each partition by a column for data skipping, and tag the column so that compaction keeps the order."""
    return rows.withMetadata(name, {"sorted": True}).sortWithinPartitions(name)


def _rebalance_for_write(rows: DataFrame) -> DataFrame:
    sort_columns = [
        column.name for column in rows.schema if column.metadata.get("sorted")
    ]
    return (
        rows.hint("rebalance").sortWithinPartitions(*sort_columns)
        if sort_columns
        else rows.hint("rebalance")
    )


def _superseded_conditions(key: Sequence[str]) -> list[str]:
    return [
        *(f"kept.{identifier(name)} <=> newer.{identifier(name)}" for name in key),
        "kept._part < newer._part",
    ]


@dataclass(frozen=True)
class _TableMetadata:
    """``folders`` lists the data parts, oldest first. ``replaced[n]`` holds the keys that part ``n + 1`` supersedes."""

    schema: dict
    folders: list[str]
    is_tsv: bool = False
    key: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)


class Store:
    """The latest committed snapshot of the tables under ``root``, plus this instance's uncommitted writes.

    ``properties`` holds small JSON values, such as job progress, and is committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root = self._files.makeQualified(self._path(root)).toString()
        self.version = self._latest_version()
        snapshot = (
            self._load_version() if self.version else {"tables": {}, "properties": {}}
        )
        self._tables = {
            name: _TableMetadata(**table) for name, table in snapshot["tables"].items()
        }
        self.properties = snapshot["properties"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._tables)

    def location(self, name: str) -> str:
        """Return the folder of a single-part table, for readers that do not understand the store format."""
        folders = self._tables[name].folders
        if len(folders) > 1:
            raise ValueError(f"{name} has pending upserts; compact it first")
        return f"{self.root}/{folders[0]}"

    def pending_sql(self, name: str) -> str | None:
        """Return a merge-on-read query for the current rows of a multi-part table, or None for a single-part table."""
        table = self._tables[name]
        if len(table.folders) == 1:
            return None

        def build_union_sql(
            folders: Sequence[str], column_names: Sequence[str], first_part: int
        ) -> str:
            paths = (identifier(f"{self.root}/{folder}") for folder in folders)
            columns = ", ".join(map(identifier, column_names))
            selects = (
                f"SELECT {columns}, {n} AS _part FROM parquet.{path}"
                for n, path in enumerate(paths, first_part)
            )
            return " UNION ALL ".join(selects)

        rows_sql = build_union_sql(
            table.folders, StructType.fromJson(table.schema).names, first_part=0
        )
        keys_sql = build_union_sql(table.replaced, table.key, first_part=1)
        join_condition = " AND ".join(_superseded_conditions(table.key))
        return f"SELECT * EXCEPT (_part) FROM ({rows_sql}) AS kept ANTI JOIN ({keys_sql}) AS newer ON {join_condition}"

    def read(
        self, name: str, schema_if_absent: StructType | str | None = None
    ) -> DataFrame:
        """Read a table's current rows. If ``schema_if_absent`` is given, a missing table reads as empty."""
        if name not in self and schema_if_absent is not None:
            return self.spark.createDataFrame([], schema_if_absent).limit(0)
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        if table.is_tsv:
            return read_tsv(self.spark, self.location(name), schema)
        if len(table.folders) == 1:
            return self.spark.read.schema(schema).parquet(self.location(name))
        return self._current_rows(table, first_part=0)

    def read_keys(
        self,
        name: str,
        keys: DataFrame,
        key_filter: Column,
        schema_if_absent: StructType | str | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but return a superset of the rows matching ``keys``. All keys must satisfy ``key_filter``.

        The filter is applied to the scan of every part, and large parts are pruned to the buckets of the keys.
        """
        if name not in self:
            return self.read(name, schema_if_absent)
        table = self._in_buckets(name, keys.columns)
        bucket_key = "+".join(keys.columns)

        @cache
        def collect_key_hashes() -> list[int]:
            typed_keys = keys.to(
                StructType(
                    [
                        StructType.fromJson(table.schema).toNullable()[column]
                        for column in keys.columns
                    ]
                )
            )
            return [
                key_hash
                for (key_hash,) in typed_keys.select(F.pmod(F.hash("*"), _MAX_BUCKETS))
                .distinct()
                .collect()
            ]

        def build_part_filter(folder: str) -> Column:
            part_match = _PART_NAME_PATTERN.search(folder)
            if part_match["key"] != bucket_key:
                return key_filter
            bucket_ids = ", ".join(
                {
                    f"'{key_hash % int(part_match['n_buckets']):05d}'"
                    for key_hash in collect_key_hashes()
                }
            )
            return key_filter & F.expr(
                f"split_part(_metadata.file_name, '-', 2) IN ({bucket_ids or 'NULL'})"
            )

        return self._current_rows(table, 0, build_part_filter)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return them as read back from storage."""
        self.write(name, rows)
        return self.read(name)

    def replace_all(self, /, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.write, name, rows) for name, rows in tables.items()),
        )

    def write(self, name: str, rows: DataFrame, as_tsv: bool = False) -> None:
        """Overwrite a table with ``rows``, as Parquet or, for external tools, as TSV."""
        self._require_same_columns(name, rows)
        self._tables[name] = _TableMetadata(
            rows.schema.jsonValue(), [self._write_part(name, rows, as_tsv)], as_tsv
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with the same ``key``. Key comparison is null-safe.

        If given, ``replacing`` specifies the keys to remove instead, so keys without a new row are deleted.
        Returns the new rows as read back from storage.
        """
        if name not in self:
            return self.replace(name, rows)
        self._require_same_columns(name, rows)
        table = self._tables[name]
        if table.replaced and table.key != list(key):
            raise ValueError(f"{name} is keyed by {table.key}, not {list(key)}")
        parts = [rows] if replacing is None else [rows, replacing.select(*key)]
        new_folders = run_concurrently(
            self.spark, *(partial(self._write_part, name, part) for part in parts)
        )
        folders = [*table.folders, new_folders[0]]
        replaced = [*table.replaced, new_folders[-1]]
        self._tables[name] = _TableMetadata(
            table.schema, folders, key=list(key), replaced=replaced
        )
        if len(folders) > MAX_PARTS:
            self._merge_parts(name)
        return self.spark.read.schema(rows.schema).parquet(
            f"{self.root}/{new_folders[0]}"
        )

    def compact(self, name: str) -> None:
        """Compact a table into a single part."""
        if len(self._tables[name].folders) > 1:
            self.write(name, _rebalance_for_write(self.read(name)))

    def forget(self, *names: str) -> None:
        """Drop tables from the next version, if they exist. Their files are not deleted."""
        for name in names:
            self._tables.pop(name, None)

    def commit(self) -> None:
        """Atomically publish all writes since the last commit."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        content = json.dumps(
            {"tables": tables, "properties": self.properties}, indent=1
        )
        temp_path = self._path(f"{self.root}/_versions/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        version_path = self._version_file(self.version + 1)
        if self._files.exists(version_path) or not self._files.rename(
            temp_path, version_path
        ):
            raise RuntimeError(
                f"another writer has committed version {self.version + 1} of {self.root}"
            )
        self.version += 1

    def spare_folder(self, kind: str, purpose: str) -> str:
        """Allocate a path for files outside the store's tables, under one of the :data:`AUXILIARY_FOLDER_KINDS`.

        After the next commit, the folder previously allocated for the same ``purpose`` counts as unused.
        """
        folder = f"{kind}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        self.properties.setdefault("spare_folders", {})[purpose] = folder
        return f"{self.root}/{folder}"

    def make_folder(self, path: str) -> None:
        """Create an empty folder."""
        self._files.mkdirs(self._path(path))

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def holds(self, path: str) -> bool:
        """Return whether ``path`` is under the store's root."""
        return self._path(path).toString().startswith(f"{self.root}/")

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from older versions and aborted runs. Delete them only when no job is running."""
        referenced = {
            folder
            for table in self._tables.values()
            for folder in (*table.folders, *table.replaced)
        }
        referenced |= set(self.properties.get("spare_folders", {}).values())
        names = (
            name
            for name in self._children("")
            if name in AUXILIARY_FOLDER_KINDS or not name.startswith("_")
        )
        part_folders = (
            f"{name}/{part}"
            for name in names
            for part in self._children(name)
            if _PART_NAME_PATTERN.fullmatch(part)
        )
        return sorted(
            f"{self.root}/{folder}"
            for folder in part_folders
            if folder not in referenced
        )

    def _require_same_columns(self, name: str, rows: DataFrame) -> None:
        """Reject schema mismatches so a job cannot overwrite another's table. To change a schema, :meth:`forget` first."""
        if name in self:
            schemas = StructType.fromJson(self._tables[name].schema), rows.schema
            stored_columns, new_columns = (
                {column.simpleString() for column in schema} for schema in schemas
            )
            if stored_columns != new_columns:
                raise ValueError(
                    f"{name} is stored with another schema: see {', '.join(sorted(stored_columns ^ new_columns))}"
                )

    def _merge_parts(self, name: str) -> None:
        """Merge the upserted parts into one. The base part is only rewritten once their total size reaches its size."""
        table = self._tables[name]
        base_size, *delta_sizes = map(self._size, table.folders)
        if sum(delta_sizes) >= base_size:
            self.compact(name)
            return
        rows_folder = self._write_part(
            name, _rebalance_for_write(self._current_rows(table, first_part=1))
        )
        keys_folder = self._write_part(
            name, self._replaced_keys(table).drop("_part").distinct()
        )
        self._tables[name] = _TableMetadata(
            table.schema,
            [table.folders[0], rows_folder],
            key=table.key,
            replaced=[keys_folder],
        )

    def _size(self, folder: str) -> int:
        return self._files.getContentSummary(self._path(self.root, folder)).getLength()

    def _in_buckets(self, name: str, key: list[str]) -> _TableMetadata:
        """Stage a table's large parts bucketed by ``key``. Relies on Spark naming each file after its partition ID."""

        @cache
        def bucket_part(folder: str) -> str:
            bucket_bits = (
                0
                if _PART_NAME_PATTERN.search(folder)["key"]
                else (self._size(folder) // BUCKET_BYTES).bit_length()
            )
            if bucket_bits < 2:
                return folder
            n_buckets = min(1 << bucket_bits, _MAX_BUCKETS)
            rows = self.spark.read.parquet(f"{self.root}/{folder}")
            bucketed_rows = rows.repartitionById(
                n_buckets, F.pmod(F.hash(*key), n_buckets)
            ).sortWithinPartitions(*key)
            return self._write_part(
                name, bucketed_rows, suffix=f"-{n_buckets}-by-{'+'.join(key)}"
            )

        table = self._tables[name]
        parts = {
            "folders": list(map(bucket_part, table.folders)),
            "replaced": list(map(bucket_part, table.replaced)),
        }
        self._tables[name] = replace(table, **parts)
        return self._tables[name]

    def _current_rows(
        self,
        table: _TableMetadata,
        first_part: int,
        part_filter: _PartFilter = _match_all_rows,
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        rows = self._numbered_parts(
            table.folders[first_part:], schema, first_part, part_filter
        )
        if table.replaced:
            replaced_keys = self._replaced_keys(table, part_filter).alias("newer")
            rows = rows.alias("kept").join(
                replaced_keys, to_columns(*_superseded_conditions(table.key)), "anti"
            )
        return rows.drop("_part")

    def _replaced_keys(
        self, table: _TableMetadata, part_filter: _PartFilter = _match_all_rows
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        return self._numbered_parts(
            table.replaced,
            StructType([schema[name] for name in table.key]),
            1,
            part_filter,
        )

    def _write_part(
        self, name: str, rows: DataFrame, as_tsv: bool = False, suffix: str = ""
    ) -> str:
        folder = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}{suffix}"
        if as_tsv:
            write_tsv(rows, f"{self.root}/{folder}")
        else:
            rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def _numbered_parts(
        self,
        folders: list[str],
        schema: StructType,
        first_part: int,
        part_filter: _PartFilter,
    ) -> DataFrame:
        scans = (
            self.spark.read.schema(schema)
            .parquet(f"{self.root}/{folder}")
            .filter(part_filter(folder))
            for folder in folders
        )
        return reduce(
            DataFrame.union,
            (
                scan.selectExpr("*", f"{n} AS _part")
                for n, scan in enumerate(scans, first_part)
            ),
        )

    def _version_file(self, version: int):
        return self._path(f"{self.root}/_versions/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the many version files that a stream commits.
        """

        def is_at_or_past_latest(version: int) -> bool:
            return not self._files.exists(self._version_file(version + 1))

        upper_bound = 1
        while not is_at_or_past_latest(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_at_or_past_latest)

    def _load_version(self) -> dict:
        stream = self._files.open(self._version_file(self.version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _children(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return (
            [child.getPath().getName() for child in self._files.listStatus(path)]
            if self._files.exists(path)
            else []
        )
