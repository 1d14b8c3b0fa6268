"""Discover candidate keys and functional dependencies within each dataset.

Shuffling the values of every column pair would move many times the input size. A constraint violated in one block is
also violated in the whole file, so all pairs are screened per block and only the few remaining are counted exactly.
``rows`` is always a materialized table of ``(path, record_no, row_values)``. Null is treated as a distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.operators.datasets.records import (
    BLOCK_ID_EXPR,
    ERROR_BODY_HEADER,
    LEADING_COLUMNS,
    discover_datasets,
    join_by_path,
    value_rows,
)
from portalyard.sources.scratch import materialize


def _build_hash_blocks(rows: DataFrame) -> DataFrame:
    """Hash each block's ``n`` rows and transpose them into ``columns``.

    Each column has its value hashes (``own``), distinct count (``groups``) and null count (``nulls``).
    """
    hashes_expr = (
        "collect_list(transform(row_values, value -> xxhash64(value))) AS hashes"
    )
    blocks = rows.groupBy(*to_columns("path", BLOCK_ID_EXPR)).agg(
        *to_columns(hashes_expr, "count(*) AS n")
    )
    transpose_expr = (
        "transform(hashes[0], (first, cid) -> transform(hashes, row -> row[cid]))"
    )
    columns_expr = f"""transform({transpose_expr}, (own, cid) -> struct(
        cid, own, size(array_distinct(own)) AS groups, n - size(array_remove(own, xxhash64(NULL))) AS nulls))"""
    return with_column_evaluated_once(blocks, "columns", columns_expr)


def _count_block_value_pairs(blocks: DataFrame) -> DataFrame:
    """Count the distinct value pairs per block for each column pair ``a <= b``, as ``(path, n, a, b, groups)``."""
    # If either column is unique or constant, the count is known without scanning the values.
    distinct_count_expr = """IF(greatest(a.groups, b.groups) = n OR least(a.groups, b.groups) = 1 OR a.cid = b.cid,
        greatest(a.groups, b.groups),
        size(array_distinct(zip_with(a.own, b.own, (x, y) -> x ^ shiftleft(y, 1)))))"""
    pair_struct = f"""struct(
        struct(a.cid, a.groups, a.nulls, a.own[0] AS first) AS a,
        struct(b.cid, b.groups, b.nulls, b.own[0] AS first) AS b,
        {distinct_count_expr} AS groups)"""
    pairs_expr = f"transform(columns, a -> transform(slice(columns, a.cid + 1, size(columns)), b -> {pair_struct}))"
    return blocks.selectExpr("path", "n", f"inline(flatten({pairs_expr}))")


def screen_column_pairs(rows: DataFrame) -> DataFrame:
    """Aggregate block statistics per dataset for each ordered column pair ``a`` and ``b``, including ``a = b``.

    ``n_rows``, ``n_blocks``, ``a_nulls``, ``b_nulls`` and ``b_varies`` are exact. The others are lower bounds:
    ``a_groups`` (distinct values), ``a_repeats`` and ``pair_repeats`` (rows that duplicate an earlier one) and
    ``min_violations`` (rows to remove for ``a`` to determine ``b``).
    """
    unordered_pairs = _count_block_value_pairs(_build_hash_blocks(rows))
    ordered_pairs = unordered_pairs.selectExpr(
        "path", "n", "groups", "stack(2, a, b, nullif(b, a), a) AS (a, b)"
    )
    return (
        ordered_pairs.filter("a IS NOT NULL")
        .groupBy(*to_columns("path", "a.cid AS a", "b.cid AS b"))
        .agg(
            *to_columns(
                "sum(n) AS n_rows",
                "count(*) AS n_blocks",
                "sum(a.nulls) AS a_nulls",
                "sum(b.nulls) AS b_nulls",
                "max(b.groups) > 1 OR min(b.first) != max(b.first) AS b_varies",
                "max(a.groups) AS a_groups",
                "sum(n - a.groups) AS a_repeats",
                "sum(n - groups) AS pair_repeats",
                "sum(groups - a.groups) AS min_violations",
            )
        )
    )


def _count_value_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(path, a, b, value_a, value_b, count)`` for the given column pairs."""
    pairs_by_path = pairs.groupBy("path").agg(
        *to_columns("collect_list(struct(a, b)) AS pairs")
    )
    exploded = join_by_path(rows, pairs_by_path).selectExpr(
        "path", "row_values", "inline(pairs)"
    )
    return exploded.groupBy(
        *to_columns(
            "path", "a", "b", "row_values[a] AS value_a", "row_values[b] AS value_b"
        )
    ).count()


def find_minimal_keys(rows: DataFrame) -> DataFrame:
    """Return ``(path, key_cids, n_rows)`` for each column, or pair of non-key columns, that is unique and non-null."""
    is_candidate = "a <= b AND n_rows >= 2 AND a_nulls + b_nulls + pair_repeats = 0"
    candidates = materialize(
        screen_column_pairs(rows)
        .filter(is_candidate)
        .select("path", "a", "b", "n_rows", "n_blocks")
    )
    confirmed = (
        _count_value_pairs(rows, candidates.filter("n_blocks > 1"))
        .groupBy("path", "a", "b")
        .agg(*to_columns("sum(count) AS n_rows", "max(count) AS top_count"))
        .filter("top_count = 1")
        .drop("top_count")
    )
    unique_keys = candidates.filter("n_blocks = 1").drop("n_blocks").union(confirmed)
    with_single_keys = unique_keys.selectExpr(
        "*", "collect_list(IF(a = b, a, NULL)) OVER (PARTITION BY path) AS singles"
    )
    minimal_keys = with_single_keys.filter(
        "a = b OR NOT arrays_overlap(singles, array(a, b))"
    )
    return minimal_keys.selectExpr(
        "path", "array_distinct(array(a, b)) AS key_cids", "n_rows"
    )


def count_violations(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the minimum number of rows to remove so that ``a`` determines ``b``, for each given column pair."""
    groups = (
        _count_value_pairs(rows, pairs)
        .groupBy("path", "a", "b", "value_a")
        .agg(*to_columns("sum(count) AS size", "max(count) AS agreeing"))
    )
    return groups.groupBy(
        *to_columns("path", "a AS determinant_cid", "b AS dependent_cid")
    ).agg(
        *to_columns(
            "sum(size) AS n_rows",
            "count(*) AS n_groups",
            "sum(size - agreeing) AS n_violations",
        )
    )


def find_dependencies(rows: DataFrame, tolerance: float) -> DataFrame:
    """Find approximate functional dependencies that are violated by at most a ``tolerance`` fraction of the rows.

    The determinant must average at least two rows per value, and the dependent must not be constant.
    """
    is_candidate = f"a != b AND b_varies AND 2 * a_groups <= n_rows AND min_violations <= {tolerance} * n_rows"
    candidates = materialize(
        screen_column_pairs(rows)
        .filter(is_candidate)
        .select("path", "a", "b", "n_rows", "a_repeats")
    )
    # Block screening cannot prune a large file's ID column. Count its values once instead of once per column pair.
    possible_ids = (
        candidates.filter("2 * a_repeats < n_rows")
        .selectExpr("path", "a", "a AS b")
        .distinct()
    )
    id_columns = count_violations(rows, possible_ids).filter("2 * n_groups > n_rows")
    remaining = candidates.join(
        id_columns.selectExpr("path", "determinant_cid AS a"), ["path", "a"], "anti"
    )
    return count_violations(rows, remaining).filter(
        f"n_violations <= {tolerance} * n_rows"
    )


def _leading_column_values(
    records: DataFrame, limit: int, *extra_exprs: str
) -> DataFrame:
    datasets = discover_datasets(records).selectExpr(
        "path", f"least(n_columns, {limit:d}) AS n_columns", *extra_exprs
    )
    return value_rows(records, materialize(datasets))


def candidate_keys(records: DataFrame, limit: int = LEADING_COLUMNS) -> DataFrame:
    """Return ``(path, cids, n_rows)`` for each minimal key of one or two of a dataset's first ``limit`` columns."""
    flags_expr = f"transform(slice(names, 1, {limit:d}), name -> name <=> {ERROR_BODY_HEADER}) AS is_error_body"
    # Null out error-body columns to exclude them: an all-null column cannot be part of a key.
    masked_expr = "zip_with(row_values, is_error_body, (value, skip) -> IF(skip, NULL, value)) AS row_values"
    keys = find_minimal_keys(
        materialize(
            _leading_column_values(records, limit, flags_expr).selectExpr(
                "path", "record_no", masked_expr
            )
        )
    )
    return keys.selectExpr(
        "path", "array_join(CAST(key_cids AS ARRAY<STRING>), ',') AS cids", "n_rows"
    )


def functional_dependencies(
    records: DataFrame, limit: int = LEADING_COLUMNS, tolerance: float = 0.01
) -> DataFrame:
    """Run :func:`find_dependencies` on each dataset's first ``limit`` columns, reporting violation counts."""
    return find_dependencies(
        materialize(_leading_column_values(records, limit)), tolerance
    )
