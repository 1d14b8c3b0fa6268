"""Data skipping for mapped files, based on per-split min/max statistics.

:func:`update_split_bounds` records the min and max of every column in every split. A value or range query across all
datasets then opens only the files that have the column, and reads only the splits whose bounds overlap the query. This
is most effective when a file is sorted by the column, as exports often are by id or date. Pagination uses only the
splits' record numbers.

Bounds are used only to prune splits, so a file without up-to-date bounds is read in full. A skipped file is assumed
unchanged since it was mapped; :func:`~portalyard.jobs.mapping.audit_mapping` reports which files have changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalyard.functions.cells import as_number, normalize_column_name, trim_to_null
from portalyard.functions.sql import to_columns, literal
from portalyard.jobs.mapping import ROW_COLUMNS, rows_of_splits, splits_of
from portalyard.operators.datasets.records import explode_columns
from portalyard.operators.joins import join_lookup
from portalyard.session import register_pickle_by_value
from portalyard.sources.scratch import materialize
from portalyard.sources.store import Store, with_sort_column

register_pickle_by_value(__name__)

Bound = str | float | None

# String bounds are truncated to a prefix, which keeps them small and can only widen them.
_MAX_BOUND_CHARS = 64

_FILE_KEY = ["folder", "path", "size", "mtime"]
_SPLIT_COLUMN_KEY = ["path", "start", "cid"]
_STAT_KINDS = [(kind, stat) for kind in ("text", "number") for stat in ("min", "max")]
_STATS_SCHEMA = "min_text string, max_text string, min_number double, max_number double"
_BOUNDS_SCHEMA = f"folder string, path string, size bigint, mtime bigint, start bigint, cid int, label string, {_STATS_SCHEMA}"


def _compute_batch_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch of cells to its bounds. Spark would sort all of a task's cells to find a string min."""
    for batch in batches:
        stats = (
            pa.table(batch)
            .group_by(_SPLIT_COLUMN_KEY, use_threads=False)
            .aggregate(_STAT_KINDS)
        )
        stat_columns = {
            f"{stat}_{kind}": stats[f"{kind}_{stat}"] for kind, stat in _STAT_KINDS
        }
        yield from pa.table(
            {name: stats[name] for name in _SPLIT_COLUMN_KEY} | stat_columns
        ).to_batches()


def update_split_bounds(store: Store) -> int:
    """Update the ``bounds`` table of a mapped folder's store, commit, and return the number of files read.

    Only new or remapped files are read. Their cells are pre-aggregated map-side.
    """
    registry = _read_registry(store)
    files_with_bounds = (
        store.read("bounds", _BOUNDS_SCHEMA).select(*_FILE_KEY).distinct()
    )
    pending_files = materialize(
        registry.filter("n_rows > 0").join(files_with_bounds, _FILE_KEY, "anti")
    )
    stale_paths = materialize(
        files_with_bounds.join(registry, _FILE_KEY, "anti").select("path")
    )
    if not (n_files := pending_files.count()) and stale_paths.isEmpty():
        return 0

    cells = rows_of_splits(splits_of(pending_files)).selectExpr(
        "path", "start", "posexplode(cells) AS (cid, cell)"
    )
    text_expr = f"left({trim_to_null('cell')}, {_MAX_BOUND_CHARS})"
    number_expr = as_number("trim(cell)")
    values = cells.selectExpr(
        *_SPLIT_COLUMN_KEY, f"{text_expr} AS text", f"{number_expr} AS number"
    )
    batch_stats = values.mapInArrow(
        _compute_batch_bounds, f"path string, start bigint, cid int, {_STATS_SCHEMA}"
    )
    agg_exprs = (
        f"{stat}({stat}_{kind}) AS {stat}_{kind}" for kind, stat in _STAT_KINDS
    )
    split_stats = materialize(
        batch_stats.groupBy(*_SPLIT_COLUMN_KEY).agg(*to_columns(*agg_exprs))
    )
    labels = explode_columns(pending_files.select(*_FILE_KEY, "names")).drop("name")
    bounds = join_lookup(split_stats, labels, ["path", "cid"], spread_by=["start"])
    store.upsert("bounds", with_sort_column(bounds, "label"), ["path"], stale_paths)
    store.commit()
    return n_files


def prune_splits(
    store: Store, column: str, low: Bound = None, high: Bound = None
) -> DataFrame:
    """Return the splits that :func:`read_rows_between` must read, each with the ``cids`` of the columns to search."""
    label = normalize_column_name(literal(column))
    kind = "text" if _are_string_bounds(low, high) else "number"
    cids_expr = f"filter(sequence(0, n_columns - 1), cid -> {normalize_column_name('names[cid]')} = {label}) AS cids"
    splits = splits_of(
        _read_registry(store).selectExpr("*", cids_expr).filter("size(cids) > 0")
    )

    low, high = (
        bound[:_MAX_BOUND_CHARS] if isinstance(bound, str) else bound
        for bound in (low, high)
    )
    bounds = store.read("bounds", _BOUNDS_SCHEMA).filter(f"label = {label}")
    overlapping_bounds = bounds.filter(
        _overlaps_range(F.col(f"min_{kind}"), F.col(f"max_{kind}"), low, high)
    )
    splits_without_bounds = splits.join(
        bounds.select(*_FILE_KEY).distinct(), _FILE_KEY, "anti"
    )
    return splits.join(overlapping_bounds, [*_FILE_KEY, "start"], "semi").unionByName(
        splits_without_bounds
    )


def read_rows_between(
    store: Store, column: str, low: Bound = None, high: Bound = None
) -> DataFrame:
    """Read the rows of all mapped datasets where a column with this label is between ``low`` and ``high``, inclusive.

    String bounds are compared with trimmed cells by code point, and numeric bounds with numeric cells as doubles.
    Either bound may be omitted. Empty cells never match. The result has the columns of the ``dataset_rows`` view.
    """
    value_expr = (
        trim_to_null("cells[cid]")
        if _are_string_bounds(low, high)
        else as_number("trim(cells[cid])")
    )
    in_range = F.exists(
        F.expr(f"transform(cids, cid -> {value_expr})"),
        lambda x: _overlaps_range(x, x, low, high),
    )
    return (
        rows_of_splits(materialize(prune_splits(store, column, low, high)))
        .filter(in_range)
        .select(*ROW_COLUMNS)
    )


def read_dataset_page(
    store: Store, name: str, first_record_no: int, n_records: int
) -> DataFrame:
    """Read the data rows among ``n_records`` records starting at ``first_record_no``, scanning only their splits.

    ``name`` is the dataset's path or SQL name. The result has the columns of the ``dataset_rows`` view.
    """
    registry = _read_registry(store)
    end = first_record_no + n_records
    dataset = registry.filter((registry.path == name) | (registry.sql_name == name))
    if dataset.isEmpty():
        raise KeyError(f"no dataset is mapped as {name}")
    overlaps_page = f"split.n_before < {end:d} AND coalesce(get(splits, at + 1).n_before > {first_record_no:d}, true)"
    splits = splits_of(
        dataset.withColumn(
            "splits", F.expr(f"filter(splits, (split, at) -> {overlaps_page})")
        )
    )
    return (
        rows_of_splits(splits)
        .filter(f"record_no >= {first_record_no:d} AND record_no < {end:d}")
        .select(*ROW_COLUMNS)
    )


def _read_registry(store: Store) -> DataFrame:
    registry = store.read("registry", "path string")
    if "splits" not in registry.columns:
        raise ValueError(f"no folder is mapped in {store.root}")
    return registry


def _are_string_bounds(low: Bound, high: Bound) -> bool:
    is_string_flags = {
        isinstance(bound, str) for bound in (low, high) if bound is not None
    }
    if len(is_string_flags) > 1:
        raise TypeError("the ends of a range must both be texts or both be numbers")
    return all(is_string_flags)


def _overlaps_range(
    min_value: Column, max_value: Column, low: Bound, high: Bound
) -> Column:
    satisfies_low = low is None or max_value >= low
    satisfies_high = high is None or min_value <= high
    return min_value.isNotNull() & satisfies_low & satisfies_high
