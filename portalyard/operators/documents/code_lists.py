"""Extract code lists from PDF data dictionaries and validate them against the datasets they describe."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.paths import dataset_id
from portalyard.functions.sql import to_columns, matches
from portalyard.operators.datasets.records import (
    discover_datasets,
    select_column_values,
    value_rows,
)
from portalyard.operators.documents.layouts import assign_line_numbers
from portalyard.operators.joins import join_lookup, join_salted
from portalyard.operators.ordering import first_per_key
from portalyard.sources.scratch import materialize

_CODE_LIST_KEY = ["doc_id", "list_no"]


def code_lists(parsed: DataFrame) -> DataFrame:
    """Return ``(doc_id, list_no, code, meaning)``, keeping the first meaning of each code in a list.

    A list is two or more consecutive lines with exactly two text boxes each. It may span page breaks and page footers.
    """
    lines = (
        assign_line_numbers(parsed)
        .groupBy("doc_id", "page_pos", "line_no")
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(`left`, box_no, text))).text AS texts"
            )
        )
        .filter(f"size(texts) > 1 OR NOT {matches('texts[0]', 'Page [0-9]+')}")
    )
    run_id = "count_if(size(texts) != 2) OVER (PARTITION BY doc_id ORDER BY page_pos, line_no) AS run"
    pairs = lines.selectExpr("*", run_id).filter("size(texts) = 2")
    list_lines = pairs.selectExpr(
        "*", "count(*) OVER (PARTITION BY doc_id, run) AS n_lines"
    ).filter("n_lines >= 2")
    numbered = list_lines.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY doc_id ORDER BY run) - 1 AS list_no"
    )
    first_meaning = "min_by(texts[1], struct(page_pos, line_no)) AS meaning"
    return numbered.groupBy(*to_columns(*_CODE_LIST_KEY, "texts[0] AS code")).agg(
        *to_columns(first_meaning)
    )


def check_code_lists(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Match the :func:`code_lists` to dataset columns and add each code's ``n_rows`` and ``status``.

    ``parsed`` should be materialized. Among the datasets of the document's resource, each list is matched to the column
    that contains the most of its codes, and at least half of them. A code is ``used`` or ``unused`` in that column, or
    ``unchecked`` if no column matches. Column values missing from the list are added as ``undocumented``.
    """
    with_counts = code_lists(parsed).selectExpr(
        "*", "count(*) OVER (PARTITION BY doc_id, list_no) AS n_codes"
    )
    codes = materialize(
        with_counts.join(parsed.select("doc_id", "resource_id"), "doc_id")
    )
    documented_datasets = discover_datasets(records).join(
        codes.select("resource_id").distinct(), "resource_id"
    )
    rows = value_rows(
        records, materialize(documented_datasets.select("path", "n_columns"))
    )
    cells = rows.selectExpr("path", "posexplode(row_values) AS (cid, code)").dropna()
    value_counts = materialize(
        cells.groupBy("path", "cid", "code").agg(*to_columns("count(*) AS n_rows"))
    )

    resource_values = value_counts.selectExpr(
        "*", f"{dataset_id('path')} AS resource_id"
    )
    matched_codes = join_salted(
        codes, resource_values, ["resource_id", "code"], spread_by=_CODE_LIST_KEY
    )
    candidates = (
        matched_codes.groupBy(*_CODE_LIST_KEY, "n_codes", "path", "cid")
        .count()
        .filter("2 * count >= n_codes")
    )
    best_columns = materialize(
        first_per_key(candidates, _CODE_LIST_KEY, ["-count", "path", "cid"]).select(
            *_CODE_LIST_KEY, "path", "cid"
        )
    )

    observed_codes = join_lookup(
        value_counts, best_columns, ["path", "cid"], spread_by=["code"]
    )
    documented_codes = codes.join(
        best_columns.toDF(*_CODE_LIST_KEY, "own_path", "own_cid"),
        _CODE_LIST_KEY,
        "left",
    )
    status = """CASE
        WHEN meaning IS NULL THEN 'undocumented'
        WHEN own_path IS NULL THEN 'unchecked'
        ELSE nvl2(n_rows, 'used', 'unused')
    END AS status"""
    return documented_codes.join(
        observed_codes, [*_CODE_LIST_KEY, "code"], "full"
    ).selectExpr(
        *_CODE_LIST_KEY,
        "code",
        "meaning",
        "coalesce(path, own_path) AS path",
        "coalesce(cid, own_cid) AS cid",
        "coalesce(n_rows, nvl2(own_path, 0, NULL)) AS n_rows",
        status,
    )


def decode_datasets(codes: DataFrame, records: DataFrame) -> DataFrame:
    """Replace the codes in every data row with their meanings, given materialized :func:`check_code_lists` output.

    If several lists define a code for the same column, the lowest ``(doc_id, list_no)`` takes precedence.
    ``decoded_cids`` holds the decoded columns, and ``undocumented_cids`` those whose value is in none of their lists.
    Only cells of columns with code lists are joined to the codes, so neither long lists nor hot codes cause task skew.
    """
    used_codes = codes.filter("status = 'used'").select(
        *_CODE_LIST_KEY, "path", "cid", "code", "meaning"
    )
    meanings = materialize(
        first_per_key(used_codes, ["path", "cid", "code"], _CODE_LIST_KEY).drop(
            *_CODE_LIST_KEY
        )
    )
    cids_by_path = meanings.groupBy("path").agg(*to_columns("collect_set(cid) AS cids"))
    datasets = materialize(
        discover_datasets(records)
        .select("path", "n_columns")
        .join(cids_by_path, "path", "left")
    )
    with_codes, without_codes = (
        datasets.filter(f"cids IS {null_check}") for null_check in ("NOT NULL", "NULL")
    )

    coded_values = select_column_values(records, with_codes.drop("n_columns"))
    cells = coded_values.selectExpr(
        "path", "record_no", "explode(picked) AS (cid, code)"
    )
    decoded_cells = join_lookup(
        cells.dropna(),
        meanings,
        ["path", "cid", "code"],
        "left",
        spread_by=["record_no"],
    )
    collect_meanings = "sort_array(collect_list(struct(cid, meaning))) AS found"
    row_meanings = decoded_cells.groupBy("path", "record_no").agg(
        *to_columns(collect_meanings)
    )
    rows = value_rows(records, with_codes).join(
        row_meanings, ["path", "record_no"], "left"
    )
    return rows.unionByName(
        value_rows(records, without_codes), allowMissingColumns=True
    ).selectExpr(
        "path",
        "record_no",
        "transform(row_values, (value, cid) -> coalesce(map_from_entries(found)[cid], value)) AS decoded_values",
        "coalesce(filter(found, one -> one.meaning IS NOT NULL).cid, array()) AS decoded_cids",
        "coalesce(filter(found, one -> one.meaning IS NULL).cid, array()) AS undocumented_cids",
    )
