"""Parse raw records into datasets, columns and rows of cells."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.cells import (
    normalize_column_name,
    trim_to_null,
    trim_array_to_null,
)
from portalyard.functions.delimited import (
    pad_or_truncate,
    is_well_formed,
    split_fields,
    tsv_line,
)
from portalyard.functions.paths import (
    dataset_id,
    delimiter_for_path,
    is_dataset_path,
    extract_portal,
)
from portalyard.functions.sql import to_columns, literal, with_column_evaluated_once
from portalyard.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_salted,
    apply_bloom_filter,
)
from portalyard.operators.ordering import with_running_totals, top_per_key
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize

# Keys and codes are usually in the leftmost columns, so multi-file profiles only inspect this many columns.
LEADING_COLUMNS = 10

# A portal that rejects a download returns a JSON error, whose first line is then parsed as a header with this name.
ERROR_BODY_HEADER = literal("{")

# Files are partitioned in blocks of consecutive records. This spreads a huge file evenly across tasks while keeping
# enough locality for partial aggregation by file and column to reduce the data before the shuffle.
BLOCK_ID_EXPR = "record_no DIV 512"

# A file up to this size may be processed by a single task. Each task gets about ``_BYTES_PER_TASK`` of such files.
SHORT_FILE_BYTES = 1 << 20
_BYTES_PER_TASK = 4 << 20


def _dispatch_by_delimiter(build_expr: Callable[[str, str], str]) -> str:
    tsv_expr = build_expr("record_text", "\t")
    csv_expr = build_expr("record_text", ",")
    return f"IF(endswith(path, '.tsv'), {tsv_expr}, {csv_expr})"


_FIELDS = _dispatch_by_delimiter(split_fields)
_IS_WELL_FORMED = _dispatch_by_delimiter(is_well_formed)


def is_profiled(cid: str, name: str, limit: int = LEADING_COLUMNS) -> str:
    """Build a predicate: the column is among the first ``limit`` and is not the start of an error response body."""
    return f"({cid} < {limit:d} AND NOT {name} <=> {ERROR_BODY_HEADER})"


def table_name_of(path: str) -> str:
    """Build an expression for the table name used to query a dataset."""
    return f"concat('vsv_', {dataset_id(path)})"


def discover_datasets(records: DataFrame) -> DataFrame:
    """Return one row per dataset: ``(path, portal, resource_id, table_name, delimiter, names, labels, n_columns)``."""
    headers = (
        records.filter(f"record_no = 0 AND {is_dataset_path('path')}")
        .select("path", "record_text")
        .distinct()
    )
    return (
        with_column_evaluated_once(headers, "names", _FIELDS)
        .filter("names IS NOT NULL")
        .selectExpr(
            "path",
            f"{extract_portal('path')} AS portal",
            f"{dataset_id('path')} AS resource_id",
            f"{table_name_of('path')} AS table_name",
            f"{delimiter_for_path('path')} AS delimiter",
            "names",
            f"transform(names, name -> {normalize_column_name('name')}) AS labels",
            "size(names) AS n_columns",
        )
    )


def explode_columns(datasets: DataFrame) -> DataFrame:
    """Explode each dataset's ``names`` and ``labels`` into one row per column, with ``cid``, ``name`` and ``label``."""
    columns = datasets.selectExpr("*", "posexplode_outer(names) AS (cid, name)").drop(
        "names", "labels"
    )
    return columns.selectExpr("*", f"{normalize_column_name('name')} AS label")


def dataset_columns(records: DataFrame) -> DataFrame:
    """Build the column catalog: each header field, whether its label ``collides`` and whether it is ``profiled``."""
    return explode_columns(discover_datasets(records)).selectExpr(
        "path",
        "cid",
        "table_name",
        "name",
        "count(*) OVER (PARTITION BY path, label) > 1 AS collides",
        f"{is_profiled('cid', 'name')} AS profiled",
    )


def body_records(records: DataFrame) -> DataFrame:
    """Return the non-header records of CSV and TSV files, including duplicates."""
    return records.filter(
        "record_no > 0 AND (endswith(path, '.csv') OR endswith(path, '.tsv'))"
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Replace ``record_text`` with its parsed ``fields``, which is null for a malformed record."""
    return with_column_evaluated_once(records, "fields", _FIELDS).drop("record_text")


def _deduplicate_into_blocks(records: DataFrame) -> DataFrame:
    """Return ``(path, block, records)``: each block's distinct body records, deduplicated before the shuffle."""
    distinct_records_expr = "collect_set(struct(record_no, record_text)) AS records"
    return (
        body_records(records)
        .groupBy(*to_columns("path", f"{BLOCK_ID_EXPR} AS block"))
        .agg(*to_columns(distinct_records_expr))
    )


def _explode_and_split_blocks(blocks: DataFrame) -> DataFrame:
    return with_fields(
        blocks.selectExpr("*", "inline_outer(records)").drop("block", "records")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Return ``(path, record_no, fields)`` for each distinct well-formed body record, even if its file has no header.

    Aggregations start from this and join the headers afterwards, when few rows remain.
    """
    return _explode_and_split_blocks(_deduplicate_into_blocks(records)).filter(
        "fields IS NOT NULL"
    )


def split_by_file_size(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return :func:`split_records` for short files and for long files, plus ``(path, n_parts)`` for the long files.

    Rows of short files are partitioned by path, so grouping or sorting within a file needs no further shuffle.
    ``n_parts`` is a long file's size in units of ``SHORT_FILE_BYTES``, rounded up.
    """
    body = body_records(records).select("path", "record_no", "record_text")
    file_sizes = materialize(
        body.groupBy("path").agg(
            *to_columns("sum(coalesce(octet_length(record_text), 0) + 1) AS n_bytes")
        )
    )
    part_counts = file_sizes.selectExpr(
        "path", f"ceil(n_bytes / {SHORT_FILE_BYTES}) AS n_parts"
    ).filter("n_parts > 1")
    short_file_records, long_file_records = (
        join_lookup(body, part_counts, ["path"], how, spread_by=[BLOCK_ID_EXPR])
        for how in ("anti", "semi")
    )
    n_bytes = (
        file_sizes.filter(f"n_bytes <= {SHORT_FILE_BYTES}")
        .selectExpr("coalesce(sum(n_bytes), 0)")
        .first()[0]
    )
    n_tasks = max(
        records.sparkSession.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK
    )
    short_file_rows = with_fields(
        short_file_records.repartition(n_tasks, "path").distinct()
    )
    return (
        short_file_rows.filter("fields IS NOT NULL"),
        split_records(long_file_records),
        part_counts,
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the dataset records, including headers, that have invalid quoting."""
    return records.filter(
        f"NOT {_IS_WELL_FORMED} AND {is_dataset_path('path')}"
    ).distinct()


def join_by_path(rows: DataFrame, dataset_attributes: DataFrame) -> DataFrame:
    """Inner-join rows that have ``path`` and ``record_no`` to per-dataset attributes."""
    return join_lookup(
        rows, materialize(dataset_attributes), ["path"], spread_by=[BLOCK_ID_EXPR]
    )


def data_rows(records: DataFrame, datasets: DataFrame | None = None) -> DataFrame:
    """Return ``(path, record_no, n_fields, cells)`` for each data row, shuffling the record text only once.

    ``datasets`` is a materialized table that selects the datasets and may add columns; it must have ``path`` and
    ``n_columns``. Records of other files are filtered out before the shuffle. The table is broadcast if it is small
    enough; otherwise each of its rows is replicated to every block of that file.
    """
    if datasets is None:
        datasets = materialize(discover_datasets(records).select("path", "n_columns"))
    if fits_broadcast(datasets):
        selected_records = records.join(
            F.broadcast(datasets.select("path")), "path", "semi"
        )
        joined = _deduplicate_into_blocks(selected_records).join(
            F.broadcast(datasets), "path"
        )
    else:
        blocks = _deduplicate_into_blocks(apply_bloom_filter(records, datasets, "path"))
        block_attributes = join_salted(
            blocks.select("path", "block"), datasets, ["path"], spread_by=["block"]
        )
        joined = blocks.join(block_attributes.hint("shuffle_hash"), ["path", "block"])
    rows = _explode_and_split_blocks(joined).filter("fields IS NOT NULL")
    aligned_rows = rows.selectExpr(
        "*",
        "size(fields) AS n_fields",
        f"{pad_or_truncate('fields', 'n_columns')} AS cells",
    )
    return aligned_rows.drop("fields", "n_columns")


def value_rows(records: DataFrame, datasets: DataFrame | None = None) -> DataFrame:
    """Like :func:`data_rows`, but with ``row_values`` in place of ``n_fields`` and ``cells``."""
    return with_column_evaluated_once(
        data_rows(records, datasets), "row_values", trim_array_to_null("cells")
    ).drop("n_fields", "cells")


def select_column_values(records: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return ``(path, record_no, picked)``: each data row's values in selected columns, projected before the shuffle.

    ``datasets`` is a materialized table of ``(path, cids)``; ``picked`` maps those cids to their values.
    """
    selected_records = join_lookup(
        body_records(records),
        datasets,
        ["path"],
        spread_by=[BLOCK_ID_EXPR],
        prefilter=True,
    )
    rows = with_fields(
        repartition_small_scan(selected_records, "path", "record_no", scan=records)
    )
    values = trim_array_to_null("transform(cids, cid -> get(fields, cid))")
    projected = (
        rows.filter("fields IS NOT NULL")
        .selectExpr("path", "record_no", "cids", f"{values} AS picked")
        .distinct()
    )
    return projected.selectExpr(
        "path", "record_no", "map_from_arrays(cids, picked) AS picked"
    )


def explode_field_values(parsed_records: DataFrame) -> DataFrame:
    """Return ``(path, cid, value)`` for every field. Every record has a field 0, so its count is the data row count."""
    fields = parsed_records.selectExpr("path", "posexplode(fields) AS (cid, field)")
    return fields.selectExpr("path", "cid", f"{trim_to_null('field')} AS value")


def value_counts(records: DataFrame) -> DataFrame:
    """Return ``(path, cid, value, n)``: the number of data rows with each value in each field."""
    return _count_field_values(split_records(records))


def _count_field_values(parsed_records: DataFrame) -> DataFrame:
    return (
        explode_field_values(parsed_records)
        .groupBy("path", "cid", "value")
        .agg(*to_columns("count(*) AS n"))
    )


def packed_value_counts(records: DataFrame) -> DataFrame:
    """Return ``(path, cid, part, counts)``: :func:`value_counts` packed into bounded-size arrays of ``(value, n)``."""
    short_file_rows, long_file_rows, part_counts = split_by_file_size(records)
    counts_col = F.expr("collect_list(struct(value, n)) AS counts")
    short_file_counts = (
        _count_field_values(short_file_rows)
        .groupBy("path", "cid")
        .agg(F.expr("0L AS part"), counts_col)
    )
    long_file_counts = join_lookup(
        _count_field_values(long_file_rows), part_counts, ["path"], spread_by=["value"]
    )
    return short_file_counts.union(
        long_file_counts.groupBy(
            *to_columns("path", "cid", "pmod(xxhash64(value), n_parts) AS part")
        ).agg(counts_col)
    )


def dataset_registry(records: DataFrame) -> DataFrame:
    """Extend :func:`discover_datasets` with counts of data rows, malformed records and ragged rows."""
    field_counts = _explode_and_split_blocks(
        _deduplicate_into_blocks(records)
    ).selectExpr("path", "array_size(fields) AS n_fields")
    datasets = discover_datasets(records).drop("labels")
    return (
        datasets.join(field_counts.groupBy("path", "n_fields").count(), "path", "left")
        .groupBy(*datasets.columns)
        .agg(
            *to_columns(
                "sum(IF(n_fields IS NOT NULL, count, 0)) AS n_rows",
                "sum(IF(n_fields IS NULL, coalesce(count, 0), 0)) AS n_malformed",
                "sum(IF(n_fields != n_columns, count, 0)) AS n_ragged",
            )
        )
    )


def preview_datasets(records: DataFrame, n: int = 3) -> DataFrame:
    """Return ``(path, record_no, cid, name, cell)`` for the first ``n`` data rows of every dataset."""
    # Take the first records within each input split, so that only those are shuffled.
    with_partition_id = (
        body_records(records)
        .filter(_IS_WELL_FORMED)
        .selectExpr("*", "spark_partition_id() AS split")
    )
    ranked = with_partition_id.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY path, split ORDER BY record_no) AS place"
    )
    candidates = ranked.filter(f"place <= {n:d}").drop("split", "place").distinct()
    first_rows = with_fields(top_per_key(candidates, ["path"], "record_no", n))
    cells = explode_columns(first_rows.join(discover_datasets(records), "path"))
    return cells.selectExpr(
        "path", "record_no", "cid", "name", "get(fields, cid) AS cell"
    )


def number_records(records: DataFrame) -> DataFrame:
    """Return ``(path, record_no, i)``: each distinct record's zero-based index, ordered by path and record number.

    Each range of 64 record numbers is packed into one bitmap before the shuffle. This removes duplicates and leaves
    1/64 of the rows to sort.
    """
    bitmaps = records.groupBy(
        *to_columns("path", "shiftright(record_no, 6) AS word")
    ).agg(*to_columns("bit_or(shiftleft(1L, int(record_no & 63))) AS bits"))
    with_offsets = with_running_totals(
        bitmaps, ["path", "word"], first="bit_count(bits)"
    )
    return (
        with_offsets.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(bits, bit) = 1")
        .selectExpr(
            "path",
            "word * 64 + bit AS record_no",
            "first + bit_count(bits & ~shiftleft(-1L, bit)) AS i",
        )
    )


def tsv_lines(records: DataFrame) -> DataFrame:
    """Return ``(path, record_no, line)``: each dataset's header and data rows as TSV with a uniform field count."""
    datasets = materialize(
        discover_datasets(records).select("path", "names", "n_columns")
    )
    headers = datasets.selectExpr(
        "path", "0L AS record_no", f"{tsv_line('names')} AS line"
    )
    rows = data_rows(records, datasets.drop("names")).selectExpr(
        "path", "record_no", f"{tsv_line('cells')} AS line"
    )
    return headers.unionByName(rows)
