"""Joins for skewed data, where one key (such as the largest portal or the word "the") accounts for many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from portalyard.functions.sql import to_columns, identifier
from portalyard.sources.store import Store

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 10_000

_ROW_OVERHEAD_BYTES = 64
_MAX_LISTED_VALUES = 500
_FILTER_BITS = 1 << 26

# The hot key list is broadcast, so its length is capped. Keys beyond the cap are joined unsalted; each of them
# accounts for at most 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 16_384


def _estimate_column_bytes(column: StructField) -> str:
    name = identifier(column.name)
    if isinstance(column.dataType, StringType | BinaryType):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(column.dataType, AtomicType):
        return "8L"
    return f"16L + 2 * coalesce(octet_length(to_json({name})), 0)"


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``rows`` has an estimated size within :data:`BROADCAST_BYTES`."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_bytes = " + ".join(
        [str(_ROW_OVERHEAD_BYTES), *map(_estimate_column_bytes, rows.schema)]
    )
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]
        <= BROADCAST_BYTES
    )


def build_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate from the values of ``column`` in ``keys`` that lets a scan skip data before a join.

    Uses an IN list for a few values and a min/max range otherwise. Rows that could match are never filtered out.
    """
    key_col = F.col(column)
    values = [
        value
        for (value,) in keys.select(column)
        .dropna()
        .distinct()
        .limit(_MAX_LISTED_VALUES + 1)
        .collect()
    ]
    if len(values) <= _MAX_LISTED_VALUES:
        return key_col.isin(values) | key_col.isNull()
    return (
        key_col.between(*keys.select(F.min(column), F.max(column)).first())
        | key_col.isNull()
    )


def read_pruned_by_keys(
    store: Store,
    table: str,
    keys: DataFrame,
    schema_if_absent: StructType | str | None = None,
) -> DataFrame:
    """Read the rows of a stored table that match ``keys``, possibly with others from the same pages and buckets."""
    return store.read_keys(
        table, keys, build_pushdown_filter(keys, keys.columns[0]), schema_if_absent
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches of ``keys`` on ``column``.

    The keys are broadcast as a bitmap of their hashes, whose size is bounded regardless of the number of keys.
    """
    bit_index = f"pmod(xxhash64({column}), {_FILTER_BITS})"
    word_index = f"{bit_index} DIV 64 AS _word"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = keys.groupBy(*to_columns(word_index)).agg(
        *to_columns(f"bit_or({bit_mask}) AS _bits")
    )
    joined = rows.selectExpr("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    candidates, unmatched = (
        joined.filter(f"coalesce(_bits, 0) & {bit_mask} {op} 0") for op in ("!=", "=")
    )
    return candidates.select(*rows.columns), unmatched.select(*rows.columns)


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep the ``rows`` whose ``column`` value may be in ``keys``. Allows false positives but no false negatives."""
    return split_by_bloom_filter(rows, keys, column)[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    prefilter: bool = False,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and otherwise fall back to :func:`join_salted`.

    The size check evaluates ``lookup`` an extra time, so pass a plain scan or a materialized result. For a selective
    inner or semi join, ``prefilter`` applies a Bloom filter to drop unmatched rows before the fallback's shuffle.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    rows = apply_bloom_filter(rows, lookup, on[0]) if prefilter else rows
    return join_salted(
        rows, lookup, on, how, spread_by=spread_by, rows_per_salt=rows_per_salt
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_salt: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to spread them across tasks.

    A hot key's rows are salted by a hash of the ``spread_by`` columns, and its lookup rows are replicated per salt.
    Detecting hot keys takes an extra scan of the join keys of ``rows``, unless ``key_counts`` provides the keys
    with their row ``count``.
    """
    salt_bucket_size = rows_per_salt or ROWS_PER_SALT
    hot_key_aliases = [f"_hot_{i}" for i in range(len(on))]
    hot_keys = F.broadcast(
        (
            rows.groupBy(*on).count()
            if key_counts is None
            else key_counts.select(*on, "count")
        )
        .toDF(*on, "_rows")
        .filter(f"_rows > {salt_bucket_size}")
        .orderBy(F.desc("_rows"), *on)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(*on, f"int(least(ceil(_rows / {salt_bucket_size}), {_MAX_SALTS}))")
        .toDF(*hot_key_aliases, "_salts")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        join_condition = to_columns(
            *(f"{key} <=> {alias}" for key, alias in zip(on, hot_key_aliases))
        )
        return (
            df.join(hot_keys, join_condition, "left")
            .selectExpr("*", f"{salt_expr} AS _salt")
            .drop(*hot_key_aliases, "_salts")
        )

    salted_rows = add_salt(
        rows, f"int(pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1)))"
    )
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
