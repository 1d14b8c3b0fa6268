"""Dataset profiling: cell types, column statistics and sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from portalyard.functions.cells import as_integer, as_number, cell_class, is_numeric
from portalyard.functions.sql import to_columns, identifier, with_column_evaluated_once
from portalyard.operators.datasets.records import (
    LEADING_COLUMNS,
    explode_columns,
    data_rows,
    discover_datasets,
    explode_field_values,
    is_profiled,
    select_column_values,
    split_records,
    value_counts,
    value_rows,
)
from portalyard.operators.joins import join_lookup
from portalyard.operators.ordering import top_per_key
from portalyard.sources.scratch import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def type_signatures(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``(names..., n)``: the table's row count per combination of cell classes in the named columns."""
    classes = (
        f"{cell_class(identifier(name))} AS {identifier(name)}" for name in names
    )
    return table.groupBy(*to_columns(*classes)).agg(*to_columns("count(*) AS n"))


def cell_types(records: DataFrame) -> DataFrame:
    """Return the class of every dataset cell, with its exact integer or nearest floating-point value."""
    cells = data_rows(records).selectExpr(
        "path", "record_no", "posexplode_outer(cells) AS (cid, cell)"
    )
    flagged = cells.selectExpr("*", "trim(cell) AS text").selectExpr(
        "*", f"{is_numeric('text')} AS numeric"
    )
    parsed = flagged.selectExpr(
        "*", f"IF(numeric, {as_integer('text')}, NULL) AS integer_value"
    )
    return parsed.selectExpr(
        "path",
        "record_no",
        "cid",
        """CASE
            WHEN cell IS NULL THEN 'null' WHEN NOT numeric THEN 'text' WHEN integer_value IS NULL THEN 'real'
            ELSE 'integer'
        END AS cell_class""",
        "integer_value",
        "IF(numeric AND integer_value IS NULL, try_cast(text AS DOUBLE), NULL) AS real_value",
    )


def profile_columns(datasets: DataFrame, limit: int = LEADING_COLUMNS) -> DataFrame:
    """Return ``(path, table_name, cids, names)``: the columns included in the type profile. The arrays may be empty."""
    cids = f"filter(sequence(0, n_columns - 1), cid -> {is_profiled('cid', 'names[cid]', limit)}) AS cids"
    return datasets.selectExpr("*", cids).selectExpr(
        "path", "table_name", "cids", "transform(cids, cid -> names[cid]) AS names"
    )


def leading_cell_classes(limit: int = LEADING_COLUMNS) -> str:
    """Build an expression for the classes of a record's first ``limit`` fields, or fewer if the record is short."""
    return f"transform(slice(fields, 1, {limit:d}), field -> {cell_class('field')})"


def signature_counts(records: DataFrame, limit: int = LEADING_COLUMNS) -> DataFrame:
    """Return ``(path, signature, table_name, n)``; ``signature`` is null for a dataset without profiled columns."""
    combinations = split_records(records).selectExpr(
        "path", f"array_join({leading_cell_classes(limit)}, ',') AS classes"
    )
    counts = (
        combinations.groupBy("path", "classes")
        .count()
        .selectExpr("path", "split(classes, ',') AS classes", "count")
    )
    signature = "nullif(array_join(transform(cids, cid -> get(classes, cid)), ',', 'null'), '') AS signature"
    signatures = counts.join(
        profile_columns(discover_datasets(records), limit), "path"
    ).selectExpr("*", signature)
    return signatures.groupBy("path", "signature", "table_name").agg(
        *to_columns("sum(count) AS n")
    )


def profile_datasets(records: DataFrame, limit: int = LEADING_COLUMNS) -> DataFrame:
    """Count each dataset's data rows by the combination of cell classes in its first ``limit`` columns."""
    return signature_counts(records, limit).filter("signature IS NOT NULL")


def type_outliers(records: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Return ``(path, record_no, cid, name, value)`` for each non-numeric value in a mostly numeric column.

    These outliers split a dataset's type profile into several signatures and prevent its rows from loading.
    """
    values = explode_field_values(split_records(records)).selectExpr(
        "*", f"NOT {is_numeric('value')} AS is_word"
    )
    counts = values.groupBy("path", "cid").agg(
        *to_columns("count(value) AS n_values", "count_if(is_word) AS n_words")
    )
    mostly_numeric = counts.filter(f"n_words BETWEEN 1 AND {max_share} * n_values")
    outlier_columns = materialize(
        join_column_metrics(records, mostly_numeric, "inner").select(
            "path", "cid", "name"
        )
    )
    selected = select_column_values(
        records,
        outlier_columns.groupBy("path").agg(
            *to_columns("sort_array(collect_list(cid)) AS cids")
        ),
    )
    cells = selected.selectExpr("path", "record_no", "explode(picked) AS (cid, value)")
    non_numeric = cells.filter(f"NOT {is_numeric('value')}")
    outliers = join_lookup(
        non_numeric, outlier_columns, ["path", "cid"], spread_by=["record_no"]
    )
    return outliers.select("path", "record_no", "cid", "name", "value")


def join_column_metrics(
    records: DataFrame, metrics: DataFrame, how: str = "left"
) -> DataFrame:
    """Join dataset columns to their ``metrics``. Metrics for extra fields and non-dataset files are dropped."""
    return explode_columns(discover_datasets(records)).join(
        metrics, ["path", "cid"], how
    )


def with_row_count(columns: DataFrame, n_fields: str) -> DataFrame:
    """Add ``n_rows``, the dataset's data row count, computed as the maximum field count over its columns."""
    return columns.selectExpr(
        "*", f"coalesce(max({n_fields}) OVER (PARTITION BY path), 0) AS n_rows"
    )


def column_statistics(records: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, maximum length, most frequent value and numeric range."""
    metrics = (
        value_counts(records)
        .selectExpr("*", f"{as_number('value')} AS number")
        .groupBy("path", "cid")
        .agg(
            *to_columns(
                "sum(n) AS n_fields",
                "sum(IF(value IS NULL, 0, n)) AS n_values",
                "count(value) AS n_distinct",
                "max(length(value)) AS max_length",
                "min(named_struct('minus_n', -n, 'value', value)) FILTER (WHERE value IS NOT NULL) AS top",
                "sum(IF(number IS NULL, 0, n)) AS n_numeric",
                "min(number) AS min_number",
                "max(number) AS max_number",
                "sum(number * n) AS total",
            )
        )
    )
    return with_row_count(join_column_metrics(records, metrics), "n_fields").selectExpr(
        "path",
        "cid",
        "n_rows",
        "n_rows - coalesce(n_values, 0) AS n_null",
        "coalesce(n_distinct, 0) AS n_distinct",
        "max_length",
        "top.value AS top_value",
        "-top.minus_n AS top_count",
        "coalesce(n_numeric, 0) AS n_numeric",
        "min_number",
        "max_number",
        "try_divide(total, n_numeric) AS mean_number",
    )


def approx_column_distinct(records: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog distinct count estimate (0.8% standard error)."""
    estimate = (
        f"hll_sketch_estimate(hll_sketch_agg(value, {log2_registers:d})) AS estimate"
    )
    values = explode_field_values(split_records(records))
    metrics = values.groupBy("path", "cid").agg(
        *to_columns("count(value) AS n", estimate)
    )
    return join_column_metrics(records, metrics).selectExpr(
        "path",
        "cid",
        "coalesce(n, 0) AS n_values",
        "coalesce(least(estimate, n), 0) AS approx_distinct",
    )


def approx_column_quantiles(
    records: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate quantiles for each column that has numeric values, using sketches merged across tasks."""
    numbers = with_column_evaluated_once(
        explode_field_values(split_records(records)), "number", as_number("value")
    ).dropna()
    sketch = f"percentile_approx(number, array({', '.join(map(str, quantiles.values()))}), {int(1 / rank_error)})"
    metrics = numbers.groupBy("path", "cid").agg(
        *to_columns("count(number) AS n_numbers", f"{sketch} AS estimates")
    )
    estimates = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return join_column_metrics(records, metrics, "inner").selectExpr(
        "path", "cid", "n_numbers", *estimates
    )


def frequent_values(records: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return ``(label, value, n_values, n)`` for each value that makes up at least ``min_share`` of a label's values.

    Only a label's ``1 / min_share`` most frequent values can qualify, so each task emits only its top values.
    """
    rows = value_rows(
        records,
        materialize(discover_datasets(records).select("path", "n_columns", "labels")),
    )
    cells = rows.selectExpr("inline(arrays_zip(labels, row_values)) AS (label, value)")
    counts = (
        cells.filter("label != '' AND value IS NOT NULL")
        .groupBy("label", "value")
        .agg(*to_columns("count(*) AS n"))
    )
    label_totals = counts.groupBy("label").agg(*to_columns("sum(n) AS n_values"))
    top_values = top_per_key(counts, ["label"], "n DESC", int(1 / min_share) + 1).join(
        label_totals, "label"
    )
    return top_values.filter(f"n >= {min_share} * n_values").select(
        "label", "value", "n_values", "n"
    )
