"""Detect changes between successive downloads (editions) of the same files. Input records have an ``edition_no``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns
from portalyard.operators.datasets.keys import leftmost_keys
from portalyard.operators.datasets.records import (
    ERROR_BODY_HEADER,
    discover_datasets,
    value_rows,
)
from portalyard.operators.graph import find_component_roots
from portalyard.operators.joins import join_lookup
from portalyard.sources.scratch import materialize

_ROW_KEY = ["file", "edition_no", "record_no"]


def _editions_as_datasets(editions: DataFrame) -> DataFrame:
    """Prefix each path with its edition number so that every edition is treated as a separate dataset."""
    return editions.selectExpr(
        "concat(string(edition_no), '/', path) AS path", "record_no", "record_text"
    )


def _edition_headers(records: DataFrame) -> DataFrame:
    return (
        discover_datasets(records)
        .filter(f"NOT names[0] <=> {ERROR_BODY_HEADER}")
        .selectExpr(
            "path AS table_id",
            "int(substring_index(path, '/', 1)) AS edition_no",
            "substring(path, instr(path, '/') + 1) AS file",
            "struct(path, n_columns, labels) AS new",
        )
    )


def _consecutive_edition_pairs(records: DataFrame) -> DataFrame:
    """Pair each edition with the previous one, returning their shared ``labels`` and both headers as ``sides``."""
    window = "OVER (PARTITION BY file ORDER BY edition_no)"
    pairs = _edition_headers(records).selectExpr(
        "*", f"lag(new) {window} AS old", f"lag(edition_no) {window} AS old_no"
    )
    pair_exprs = [
        "array_intersect(new.labels, old.labels) AS labels",
        "array(old, new) AS sides",
    ]
    return pairs.selectExpr(
        "table_id", "file", "old_no", "edition_no", *pair_exprs
    ).filter("array_size(labels) > 0")


def _distinct_rows(records: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Project the rows of each comparison onto the shared labels and deduplicate them.

    Returns ``(table_id, part, row_values, record_no)``, where part 0 is the older edition and part 1 the newer.
    """
    cids_expr = "transform(labels, label -> int(array_position(side.labels, label)) - 1) AS cids"
    projections = (
        comparisons.selectExpr("*", "posexplode(sides) AS (part, side)")
        .groupBy(*to_columns("side.path AS path", "side.n_columns AS n_columns"))
        .agg(*to_columns(f"collect_list(struct(table_id, part, {cids_expr})) AS uses"))
    )
    rows = value_rows(records, materialize(projections)).selectExpr(
        "record_no", "row_values", "inline(uses)"
    )
    shared_values = "transform(cids, cid -> row_values[cid]) AS row_values"
    return rows.groupBy(*to_columns("table_id", "part", shared_values)).agg(
        *to_columns("min(record_no) AS record_no")
    )


def _match_rows_by_key(
    records: DataFrame, row: str = "struct(record_no, row_values)"
) -> tuple[DataFrame, DataFrame]:
    """Match the rows of consecutive editions by key.

    Returns the comparisons with their ``key_cids``, and the ``old`` and ``new`` values of the ``row`` expression for
    each comparison and ``key``.
    """
    comparisons = materialize(_consecutive_edition_pairs(records))
    rows = materialize(_distinct_rows(records, comparisons))
    keys = leftmost_keys(rows).selectExpr(
        "table_id", "IF(size(key_cids) = 0, array(0), key_cids) AS key_cids"
    )
    keyed_comparisons = materialize(comparisons.drop("sides").join(keys, "table_id"))

    pivot_exprs = (
        f"max(IF(part = {part}, {row}, NULL)) AS {name}"
        for part, name in enumerate(["old", "new"])
    )
    return keyed_comparisons, (
        join_lookup(
            rows,
            keyed_comparisons.select("table_id", "key_cids"),
            ["table_id"],
            spread_by=["record_no"],
        )
        .groupBy(
            *to_columns(
                "table_id", "transform(key_cids, cid -> row_values[cid]) AS key"
            )
        )
        .agg(*to_columns(*pivot_exprs))
    )


def edition_changes(editions: DataFrame) -> DataFrame:
    """Return the rows that were ``added``, ``removed`` or ``changed`` between consecutive editions of each file.

    Only columns present in both editions are compared, by label and by value, so order, quoting and padding are
    ignored. Rows are matched on ``key_labels``, the leftmost columns that uniquely identify rows in both editions.
    """
    comparisons, row_pairs = _match_rows_by_key(_editions_as_datasets(editions))
    changes = row_pairs.filter("NOT old.row_values <=> new.row_values")
    changed_labels_expr = "filter(labels, (label, cid) -> NOT old.row_values[cid] <=> new.row_values[cid])"
    return join_lookup(
        materialize(changes), comparisons, ["table_id"], spread_by=["key"]
    ).selectExpr(
        "file AS path",
        "edition_no",
        "old.record_no AS old_record_no",
        "new.record_no AS new_record_no",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "labels",
        "transform(key_cids, cid -> labels[cid]) AS key_labels",
        f"IF(old IS NULL OR new IS NULL, NULL, {changed_labels_expr}) AS changed_labels",
        "old.row_values AS old_values",
        "new.row_values AS new_values",
    )


def row_history(editions: DataFrame) -> DataFrame:
    """Return every version of each file's rows, with the range of editions it was valid for and why it ended.

    A history is a chain of rows matched as in :func:`edition_changes`, identified by its first row. The chains are the
    connected components of those matches, found in a number of passes logarithmic in the number of editions. A new
    version starts when the value under any label changes; a label missing from an edition is treated as null. Rows are
    compared by SHA-256 hash, and only the first row of each version is joined back to its labels and values.
    """
    records = _editions_as_datasets(editions)
    window = "OVER (PARTITION BY file, origin ORDER BY edition_no)"
    comparisons, row_pairs = _match_rows_by_key(records, row="record_no")
    matched = materialize(row_pairs.select("table_id", "old", "new").dropna())
    edge_exprs = (
        "struct(file, old_no AS edition_no, old AS record_no)",
        "struct(file, edition_no, new AS record_no)",
    )
    roots = find_component_roots(
        join_lookup(matched, comparisons, ["table_id"], spread_by=["new"]).selectExpr(
            *edge_exprs
        )
    )

    is_latest = "edition_no = max(edition_no) OVER (PARTITION BY file) AS is_latest"
    headers = materialize(
        _edition_headers(records).selectExpr("new.*", "file", "edition_no", is_latest)
    )
    is_first_occurrence = (
        "(value, cid) -> array_position(labels, labels[cid]) = cid + 1"
    )
    dedup_exprs = (
        "array_distinct(labels) AS labels",
        f"filter(row_values, {is_first_occurrence}) AS row_values",
    )
    rows = value_rows(records, headers).selectExpr(*_ROW_KEY, "is_latest", *dedup_exprs)
    cells_expr = "sort_array(filter(arrays_zip(labels, row_values), cell -> cell.row_values IS NOT NULL))"
    origins = roots.selectExpr(
        "node.*", "struct(component.edition_no, component.record_no) AS start"
    )
    versions = (
        rows.groupBy(
            *to_columns(
                "file",
                "edition_no",
                "is_latest",
                f"unhex(sha2(to_json({cells_expr}), 256)) AS content",
            )
        )
        .agg(*to_columns("min(record_no) AS record_no"))
        .join(origins, _ROW_KEY, "left")
        .selectExpr("*", "coalesce(start, struct(edition_no, record_no)) AS origin")
        .selectExpr(
            "*",
            f"content <=> lag(content) {window} AS is_same",
            f"lead(true) {window} AS goes_on",
        )
        .selectExpr("*", f"int(count_if(NOT is_same) {window}) AS version_no")
        .groupBy("file", "origin", "version_no")
        .agg(
            *to_columns(
                "min(edition_no) AS first_edition",
                "max(edition_no) AS last_edition",
                "int(count(*)) AS n_editions",
                "min_by(record_no, edition_no) AS record_no",
                "IF(count(goes_on) = count(*), 'changed', IF(any(is_latest), NULL, 'removed')) AS ended_by",
            )
        )
    )
    row_contents = rows.drop("is_latest").withColumnRenamed(
        "edition_no", "first_edition"
    )
    # Force a sort-merge join: Spark estimates the rows' size from the packed records and could wrongly broadcast them.
    return versions.join(
        row_contents.hint("merge"), ["file", "first_edition", "record_no"]
    ).selectExpr(
        "file AS path",
        "origin.edition_no AS origin_edition",
        "origin.record_no AS origin_record_no",
        *("version_no", "first_edition", "last_edition", "n_editions"),
        *("record_no", "labels", "row_values", "ended_by"),
    )
