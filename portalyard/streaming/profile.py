"""Incremental type profiling of datasets, updated while their records are still downloading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.cells import CELL_CLASSES
from portalyard.functions.paths import is_dataset_path
from portalyard.functions.sql import to_columns
from portalyard.operators.datasets.profiling import leading_cell_classes
from portalyard.operators.datasets.records import (
    LEADING_COLUMNS,
    is_profiled,
    with_fields,
)
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.store import Store
from portalyard.streaming.feeds import (
    deduplicate_deliveries,
    merge_into,
    make_sum_combiner,
)


def count_cell_types(store: Store, records: DataFrame) -> None:
    """Add the cell type counts of a batch of records to ``type_counts``.

    Rows can arrive before their header, so all leading positions are counted regardless of the file's actual column
    count. A header counts as one cell of class ``header`` in each position where it defines a profiled column.
    """
    parsed_df = with_fields(
        repartition_small_scan(records, "path", "record_no").filter(
            f"record_no >= 0 AND {is_dataset_path('path')}"
        )
    )
    header_class_expr = f"IF({is_profiled('cid', 'name')}, 'header', '')"
    header_classes_expr = f"transform(slice(fields, 1, {LEADING_COLUMNS}), (name, cid) -> {header_class_expr})"
    classified_df = parsed_df.filter("fields IS NOT NULL").selectExpr(
        "path",
        "record_no",
        f"array_join(IF(record_no = 0, {header_classes_expr}, {leading_cell_classes()}), ',') AS classes",
    )
    new_df = deduplicate_deliveries(store, classified_df, "record_no", within=["path"])
    signature_counts_df = new_df.groupBy(
        *to_columns("path", "classes", "IF(record_no = 0, '', 'null') AS if_missing")
    ).count()
    cells_df = signature_counts_df.selectExpr(
        "*", f"explode(sequence(0, {LEADING_COLUMNS - 1})) AS cid"
    ).selectExpr("*", "coalesce(get(split(classes, ','), cid), if_missing) AS class")
    counts_df = cells_df.selectExpr(
        "path",
        "cid",
        *(
            f"IF(class = '{name}', count, 0) AS n_{name}"
            for name in ("header", *CELL_CLASSES)
        ),
    )
    merge_into(
        store,
        "type_counts",
        ["path", "cid"],
        counts_df,
        make_sum_combiner("path", "cid"),
    )
    store.commit()


def type_profile(store: Store) -> DataFrame:
    """Return ``(path, cid, n_null, n_integer, n_real, n_text)`` for the profiled columns whose header has arrived."""
    return store.read("type_counts").filter("n_header > 0").drop("n_header")
