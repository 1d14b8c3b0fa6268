"""Suggest the most likely parent key for each orphaned foreign key value."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.spelling import deletion_hashes, typo_distance
from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.operators.datasets.records import discover_datasets, value_rows
from portalyard.operators.datasets.relations import inclusion_dependencies
from portalyard.operators.joins import join_lookup, apply_bloom_filter
from portalyard.sources.scratch import materialize

_CHILD = ["child_path", "child_cid"]
_PARENT = ["parent_path", "parent_cid"]
_ORPHAN_KEY = [*_CHILD, *_PARENT, "bad_value"]


def _key_cells(records: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return ``(path, cid, value, record_no, facts)`` for the non-null cells of the child and parent key columns.

    ``facts`` holds the row's values, each prefixed with its column label.
    """
    key_columns = (
        foreign_keys.select(*_CHILD)
        .union(foreign_keys.select(*_PARENT))
        .toDF("path", "cid")
    )
    cids_by_path = key_columns.groupBy("path").agg(
        *to_columns("collect_set(cid) AS cids")
    )
    datasets = materialize(
        discover_datasets(records)
        .select("path", "n_columns", "labels")
        .join(cids_by_path, "path")
    )
    labelled_value = "IF(array_position(labels, label) = at + 1, concat(string(length(label)), ':', label, row_values[at]), NULL)"
    labelled_values = (
        f"array_compact(transform(labels, (label, at) -> {labelled_value}))"
    )
    rows = with_column_evaluated_once(
        value_rows(records, datasets), "facts", labelled_values
    )
    cells = rows.selectExpr("*", "explode(cids) AS cid")
    return cells.selectExpr(
        "path", "cid", "row_values[cid] AS value", "record_no", "facts"
    ).filter("value IS NOT NULL")


def _find_fuzzy_key_matches(orphans: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Find the parent keys (``value``) within edit distance 1 (``n_edits``) of each ``bad_value``, ignoring case."""
    bad_values = materialize(
        orphans.selectExpr(
            *_PARENT, "bad_value", "lower(bad_value) AS typed"
        ).distinct()
    )
    length_range = "explode(sequence(length(typed) - 1, length(typed) + 1)) AS length"
    candidate_lengths = bad_values.selectExpr(*_PARENT, length_range).distinct()
    normalized_keys = parent_keys.selectExpr(
        *_PARENT, "value", "lower(value) AS meant", "length(lower(value)) AS length"
    )
    candidate_keys = join_lookup(
        normalized_keys,
        candidate_lengths,
        [*_PARENT, "length"],
        "semi",
        spread_by=["value"],
    )
    # Strings that share a hash are at most one insertion away from a common string, so hash buckets stay small.
    hash_matches = bad_values.selectExpr(
        "*", f"explode({deletion_hashes('typed')}) AS hash"
    ).join(
        candidate_keys.selectExpr("*", f"explode({deletion_hashes('meant')}) AS hash"),
        [*_PARENT, "hash"],
    )
    pairs = hash_matches.select(*_PARENT, "bad_value", "value").distinct()
    with_distance = with_column_evaluated_once(
        pairs, "n_edits", typo_distance("lower(bad_value)", "lower(value)")
    )
    return with_distance.filter("n_edits IS NOT NULL")


def propose_key_repairs(records: DataFrame) -> DataFrame:
    """Return every orphan row of the discovered foreign keys, with its most likely ``repaired_value``.

    Candidates are the parent keys within edit distance 1, ignoring case. They are ranked by fewest edits, then by most
    values shared by the parent and child rows under the same label, then by highest frequency in the child column.
    """
    foreign_keys = materialize(
        inclusion_dependencies(records)
        .filter("n_orphan_rows > 0")
        .select(*_CHILD, *_PARENT)
    )
    cells = materialize(_key_cells(records, foreign_keys))
    value_counts = materialize(cells.groupBy("path", "cid", "value").count()).toDF(
        *_CHILD, "value", "n_uses"
    )
    parent_rows = cells.drop("record_no").toDF(*_PARENT, "value", "parent_facts")
    child_values = join_lookup(value_counts, foreign_keys, _CHILD, spread_by=["value"])
    distinct_keys = value_counts.drop("n_uses").toDF(*_PARENT, "value")
    unmatched = child_values.join(distinct_keys, [*_PARENT, "value"], "anti")
    orphans = materialize(unmatched.selectExpr(*_CHILD, *_PARENT, "value AS bad_value"))

    # Few rows are orphans or candidates, so Bloom filters keep the other rows' facts arrays out of the joins.
    fuzzy_matches = materialize(_find_fuzzy_key_matches(orphans, distinct_keys))
    candidates = (
        fuzzy_matches.join(
            apply_bloom_filter(
                parent_rows, fuzzy_matches, "xxhash64(parent_path, parent_cid, value)"
            ),
            [*_PARENT, "value"],
        )
        .join(orphans, [*_PARENT, "bad_value"])
        .join(value_counts, [*_CHILD, "value"], "left")
        .groupBy(*_ORPHAN_KEY)
        .agg(
            *to_columns(
                "collect_list(struct(n_edits, parent_facts, coalesce(n_uses, 0) AS n_uses, value)) AS candidates"
            )
        )
    )
    orphan_candidates = materialize(orphans.join(candidates, _ORPHAN_KEY, "left"))
    child_rows = cells.toDF(*_CHILD, "bad_value", "record_no", "facts")
    filtered_rows = apply_bloom_filter(
        child_rows, orphans, "xxhash64(child_path, child_cid, bad_value)"
    )
    best_candidate = """array_min(transform(candidates, one -> struct(
        one.n_edits, -size(array_intersect(facts, one.parent_facts)) AS disagreement, -one.n_uses, one.value)))"""
    repairs = with_column_evaluated_once(
        join_lookup(
            filtered_rows,
            orphan_candidates,
            [*_CHILD, "bad_value"],
            spread_by=["record_no"],
        ),
        "best",
        best_candidate,
    )
    return repairs.selectExpr(
        *_CHILD,
        "record_no",
        *_PARENT,
        "bad_value",
        "best.value AS repaired_value",
        "best.n_edits",
        "-best.disagreement AS n_agreeing",
        "bigint(coalesce(array_size(candidates), 0)) AS n_candidates",
    )
