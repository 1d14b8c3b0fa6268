"""Propose repairs for empty or misspelt cells that violate a functional dependency between two columns.

Most column pairs are pruned cheaply, using the determinant's cardinality and the violation counts within blocks of
adjacent rows, which give a lower bound for the whole dataset. Values are counted only for the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from portalyard.functions.sql import to_columns
from portalyard.operators.datasets.determinants import as_codes, count_errors
from portalyard.operators.datasets.records import join_by_path, value_rows
from portalyard.operators.joins import join_lookup, join_salted, apply_bloom_filter
from portalyard.operators.ordering import first_per_key
from portalyard.session import register_pickle_by_value
from portalyard.sources.scratch import materialize

register_pickle_by_value(__name__)

_BITMAP_WORDS = 16
_PAIR_KEY = ["path", "determinant_cid", "cid"]
_GROUP_KEY = [*_PAIR_KEY, "key"]
_DETERMINANT_TYPE = pa.struct({"cid": pa.int32(), "n": pa.int64()})
_ERRORS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "determinant": _DETERMINANT_TYPE,
        "errors": pa.list_(pa.int64()),
    }
)


def _split_by_dataset(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows with the same path. Any split gives a lower bound, so no shuffle is needed."""
    return (
        batch[start:end]
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["path"]).run_ends.to_pylist()]
        )
    )


def _count_block_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in _split_by_dataset(batch)):
        determinants = block["determinants"][0].values
        hashes = block["hashes"].flatten().to_numpy().reshape(len(block), -1)
        codes, cids = as_codes(hashes), determinants.field("cid").to_pylist()
        non_null_codes = (codes[:, np.flatnonzero(hashes[:, cid])] for cid in cids)
        errors = [
            count_errors(subset[cid], subset)
            for cid, subset in zip(cids, non_null_codes)
        ]
        yield pa.record_batch(
            [pa.repeat(block["path"][0], len(cids)), determinants, errors],
            _ERRORS_SCHEMA.names,
        )


def _candidate_determinants(cells: DataFrame, rows_per_group: int) -> DataFrame:
    """Return ``(path, cid)`` for each column whose cardinality may be low enough for a determinant.

    Values are hashed into a bitmap, whose number of set bits is a lower bound on the distinct count.
    """
    slots = cells.selectExpr(
        "path", "cid", f"int(pmod(xxhash64(value), {64 * _BITMAP_WORDS})) AS slot"
    )
    word_exprs = (
        f"bit_or(IF(slot DIV 64 = {i}, shiftleft(1L, slot % 64), 0))"
        for i in range(_BITMAP_WORDS)
    )
    n_bits = " + ".join(f"bit_count({word})" for word in word_exprs)
    columns = slots.groupBy("path", "cid").agg(
        F.expr(f"count(*) >= {rows_per_group:d}L * ({n_bits}) AS may_repeat")
    )
    return columns.where("may_repeat").drop("may_repeat")


def _candidate_dependencies(
    rows: DataFrame, rows_per_group: int, min_percent: int
) -> DataFrame:
    """Return ``(path, pairs)``, where ``pairs`` lists the candidate dependencies as ``(determinant_cid, cid)``."""
    cells = rows.selectExpr("path", "posexplode(row_values) AS (cid, value)").dropna()
    low_cardinality = materialize(_candidate_determinants(cells, rows_per_group))
    by_value = apply_bloom_filter(
        cells, low_cardinality, "xxhash64(path, cid)"
    ).groupBy("path", "cid", "value")
    column_stats = (
        by_value.count()
        .groupBy("path", "cid")
        .agg(*to_columns("sum(count) AS n", "count(*) AS n_groups"))
    )
    determinants = column_stats.where(
        f"n_groups > 1 AND n >= {rows_per_group:d} * n_groups"
    ).groupBy("path")
    with_determinants = join_by_path(
        rows, determinants.agg(F.expr("collect_list(struct(cid, n)) AS determinants"))
    )
    hashes_expr = (
        "transform(row_values, value -> nvl2(value, xxhash64(value) | 1, 0)) AS hashes"
    )
    hashed = with_determinants.selectExpr("path", "determinants", hashes_expr)
    errors = hashed.mapInArrow(_count_block_errors, from_arrow_schema(_ERRORS_SCHEMA))
    by_pair = errors.selectExpr("*", "posexplode(errors) AS (cid, n_errors)").groupBy(
        "path", "determinant", "cid"
    )
    is_candidate = f"100 * (determinant.n - n_errors) >= {min_percent:d} * determinant.n AND cid != determinant.cid"
    pairs = (
        by_pair.agg(F.sum("n_errors").alias("n_errors"))
        .where(is_candidate)
        .groupBy("path")
    )
    return pairs.agg(
        F.expr("collect_list(struct(determinant.cid AS determinant_cid, cid)) AS pairs")
    )


def _majority_values(counts: DataFrame, min_percent: int) -> DataFrame:
    """Return the majority ``new_value`` and its count ``n_agreeing`` for conflicting groups of valid dependencies."""
    groups = counts.groupBy(*_GROUP_KEY).agg(
        *to_columns("sum(count) AS n", "max(struct(count, value)) AS top")
    )
    agreement_check = f"100 * sum(IF(2 * top.count > n, top.count, 0)) >= {min_percent:d} * sum(n) AS holds"
    value_counts = counts.groupBy(*_PAIR_KEY, "value").agg(F.sum("count").alias("n"))
    checks = [
        (groups, agreement_check),
        (value_counts, "2 * max(n) <= sum(n) AS holds"),
    ]
    consistent, varied = (
        df.groupBy(*_PAIR_KEY).agg(F.expr(check)).where("holds") for df, check in checks
    )
    conflicts = groups.where("2 * top.count > n AND top.count < n AND top.value != ''")
    repairable = join_lookup(
        conflicts,
        materialize(consistent.intersect(varied)),
        _PAIR_KEY,
        "semi",
        spread_by=["key"],
    )
    return repairable.selectExpr(
        *_GROUP_KEY, "top.value AS new_value", "top.count AS n_agreeing"
    )


def propose_cell_repairs(
    records: DataFrame, rows_per_group: int = 5, min_percent: int = 95
) -> DataFrame:
    """Return ``(path, record_no, cid, old_value, new_value, determinant_cid, n_agreeing)`` for each repairable cell.

    A column determines another if it averages at least ``rows_per_group`` rows per value, at least ``min_percent``
    percent of those rows have their group's majority value in the dependent column, and no single dependent value
    accounts for more than half of them. The majority value is proposed for a cell that is empty or that, ignoring
    case, is at most one insertion or deletion away from it. If a cell has several proposals, the one supported by the
    most rows is kept. All cells are evaluated against the original values, so repairs never cascade.
    """
    rows = materialize(value_rows(records))
    pairs = join_by_path(
        rows, _candidate_dependencies(rows, rows_per_group, min_percent)
    ).selectExpr("*", "inline(pairs)")
    # Values are never empty, so the empty string is a safe sentinel for null in the join keys.
    value_exprs = (
        "row_values[determinant_cid] AS key",
        "coalesce(row_values[cid], '') AS value",
    )
    cells = pairs.selectExpr(*_PAIR_KEY, "record_no", *value_exprs).where(
        "key IS NOT NULL"
    )
    counts = materialize(cells.groupBy(*_GROUP_KEY, "value").count())

    old, new = "lower(value)", "lower(new_value)"
    is_empty_or_typo = f"value = '' OR levenshtein({old}, {new}, 1) = abs(length({old}) - length({new}))"
    with_majority = join_salted(
        counts, _majority_values(counts, min_percent), _GROUP_KEY, spread_by=["value"]
    )
    violations = with_majority.where("value != new_value")
    proposals = materialize(violations.where(is_empty_or_typo).drop("count"))
    candidate_cells = apply_bloom_filter(
        cells, proposals, f"xxhash64({', '.join(_GROUP_KEY)}, value)"
    )
    repairs = join_lookup(
        candidate_cells, proposals, [*_GROUP_KEY, "value"], spread_by=["record_no"]
    )
    return first_per_key(
        repairs, ["path", "record_no", "cid"], ["-n_agreeing", "determinant_cid"]
    ).selectExpr(
        "path",
        "record_no",
        "cid",
        "nullif(value, '') AS old_value",
        "new_value",
        "determinant_cid",
        "n_agreeing",
    )
