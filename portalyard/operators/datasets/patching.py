"""Decide which proposed repairs are safe and apply them to dataset records.

The output is also a records table, so profiling, key discovery and normalization can run on it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.delimited import pad_or_truncate, join_fields, split_fields
from portalyard.functions.sql import to_columns, let
from portalyard.operators.datasets.records import select_column_values
from portalyard.operators.joins import join_lookup, split_by_bloom_filter
from portalyard.sources.scratch import materialize

MIN_AGREEING_PROPOSALS = 1


def with_usage_counts(key_repairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return keys that have a proposal, with each value's row count in its column: ``n_bad`` and ``n_repaired``."""
    proposals = materialize(key_repairs.filter("repaired_value IS NOT NULL"))
    value_key = ["path", "cid", "value"]
    values_to_count = proposals.selectExpr(
        "child_path", "child_cid", "explode(array(bad_value, repaired_value))"
    ).toDF(*value_key)
    columns = materialize(
        values_to_count.groupBy("path").agg(F.collect_set("cid").alias("cids"))
    )
    cells = select_column_values(records, columns).selectExpr(
        "path", "explode(picked) AS (cid, value)"
    )
    usage_counts = materialize(
        cells.groupBy(*value_key).count().join(values_to_count.distinct(), value_key)
    )
    for side in "bad", "repaired":
        join_keys = ["child_path", "child_cid", f"{side}_value"]
        proposals = join_lookup(
            proposals,
            usage_counts.toDF(*join_keys, f"n_{side}"),
            join_keys,
            "left",
            spread_by=["record_no"],
        )
    return proposals.fillna(0, "n_repaired")


def resolve_repairs(
    cell_repairs: DataFrame,
    key_repairs: DataFrame,
    min_agreeing: int = MIN_AGREEING_PROPOSALS,
) -> DataFrame:
    """Return ``(path, record_no, cid, old_value, new_value, status, proposals, grounds)`` per cell with a proposal.

    A cell is ``repaired`` if its trusted proposals agree on one ``new_value``, ``disputed`` if they conflict, and
    ``unconfirmed`` if it has none. ``proposals`` lists all proposed values and ``grounds`` their types, trusted or not.

    A functional dependency proposal is a majority vote and is always trusted. For a foreign key, the typo could be in
    the parent instead, so the proposed value must be more frequent than the old one in the child column itself; see
    :func:`with_usage_counts`. Since sequential IDs are all one edit from another ID, the proposal must also either
    change only case, or be the sole candidate and have a parent row that agrees in at least ``min_agreeing`` columns.
    """
    is_trusted = f"n_repaired > n_bad AND (n_edits = 0 OR n_candidates = 1 AND n_agreeing >= {min_agreeing:d})"
    dependency_proposals = cell_repairs.selectExpr(
        "path",
        "record_no",
        "cid",
        "old_value",
        "new_value AS value",
        "'dependency' AS ground",
        "true AS is_trusted",
    )
    reference_proposals = key_repairs.selectExpr(
        "child_path",
        "record_no",
        "child_cid",
        "bad_value",
        "repaired_value",
        "'reference'",
        is_trusted,
    )
    aggregations = to_columns(
        "collect_set(value) FILTER (WHERE is_trusted) AS trusted",
        "sort_array(collect_set(value)) AS proposals",
        "sort_array(collect_set(ground)) AS grounds",
    )
    cell_key = ["path", "record_no", "cid", "old_value"]
    status = "CASE size(trusted) WHEN 0 THEN 'unconfirmed' WHEN 1 THEN 'repaired' ELSE 'disputed' END AS status"
    cells = (
        dependency_proposals.union(reference_proposals)
        .groupBy(*cell_key)
        .agg(*aggregations)
    )
    new_value = "IF(size(trusted) = 1, trusted[0], NULL) AS new_value"
    return cells.selectExpr(*cell_key, new_value, status, "proposals", "grounds")


def apply_repairs(records: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return all ``records`` with repaired cells set to their ``new_value`` and listed in ``patched_cids``.

    ``repairs`` must have at most one row per ``(path, record_no, cid)``; rows with a null ``new_value`` are ignored.
    Other fields, including extra ones, are preserved, and short records are padded as needed. Malformed records and
    those without a repair keep their exact text. A Bloom filter lets most records without a repair bypass the join.
    """
    patch_expr = (
        "map_from_entries(sort_array(collect_list(struct(cid, new_value)))) AS patch"
    )
    patches = materialize(
        repairs.filter("new_value IS NOT NULL")
        .groupBy("path", "record_no")
        .agg(F.expr(patch_expr))
    )
    source_records = records.select("path", "record_no", "record_text")
    record_hash = "xxhash64(path, record_no)"
    candidates, unaffected = split_by_bloom_filter(source_records, patches, record_hash)
    joined = join_lookup(
        candidates, patches, ["path", "record_no"], "left", spread_by=["record_text"]
    )
    new_text = f"""IF(endswith(path, '.tsv'), {_patched_record_expr("\t")}, {_patched_record_expr(",")})"""
    patched = joined.withColumn(
        "patched", F.expr(f"IF(patch IS NULL, NULL, {new_text})")
    ).selectExpr(
        "path",
        "record_no",
        "coalesce(patched, record_text) AS record_text",
        "IF(patched IS NULL, array(), map_keys(patch)) AS patched_cids",
    )
    return patched.union(unaffected.selectExpr("*", "array()"))


def _patched_record_expr(delimiter: str) -> str:
    padded = pad_or_truncate(
        "_given", "greatest(size(_given), array_max(map_keys(patch)) + 1)"
    )
    fields = f"transform({padded}, (_old, _cid) -> coalesce(patch[_cid], _old))"
    return let(
        "_given", split_fields("record_text", delimiter), join_fields(fields, delimiter)
    )
