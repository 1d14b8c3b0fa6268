"""Validate primary key, foreign key and not-null constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns, identifier, literal


class ConstraintError(ValueError):
    """Raised when rows violate a constraint and are therefore not published."""


@dataclass(frozen=True)
class Constraints:
    """The constraints on a table. ``parents`` maps each parent table to the foreign key columns shared with it."""

    primary_key: Sequence[str]
    required: Sequence[str] = ()
    parents: Mapping[str, Sequence[str]] = field(default_factory=dict)


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``(key..., n)`` for each duplicate key. Rows with a null in any key column are ignored."""
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(*to_columns("count(*) AS n"))
        .filter("n > 1")
    )


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``(key..., n_children)`` for each foreign key value with no parent row. Null keys are allowed."""
    referenced_keys = (
        child_df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(*to_columns("count(*) AS n_children"))
    )
    return referenced_keys.join(parent_df.select(*key).distinct(), list(key), "anti")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, n_rows, n_null)`` for each of ``columns``, even if the input is empty."""
    count_structs = ", ".join(
        f"named_struct('column_name', {literal(name)}, 'n_rows', count(*),"
        f" 'n_null', count_if({identifier(name)} IS NULL))"
        for name in columns
    )
    return df.selectExpr(f"array({count_structs}) AS counts").selectExpr(
        "inline_outer(counts)"
    )


def find_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> DataFrame:
    """Return ``(table_name, problem, n)`` for each violated constraint, where ``n`` counts offending keys or values."""
    check_results = []
    for name, table_constraints in constraints.items():
        df = tables[name]
        table_name_expr = f"{literal(name)} AS table_name"
        duplicates = check_primary_key(df, table_constraints.primary_key)
        check_results.append(
            duplicates.selectExpr(
                table_name_expr, "'repeated key' AS problem", "count(*) AS n"
            )
        )
        null_counts = check_not_null(
            df, [*table_constraints.primary_key, *table_constraints.required]
        )
        check_results.append(
            null_counts.selectExpr(
                table_name_expr, "concat('null ', column_name)", "n_null"
            )
        )
        for parent, key in table_constraints.parents.items():
            orphans = check_foreign_key(df, tables[parent], key)
            check_results.append(
                orphans.selectExpr(
                    table_name_expr, literal(f"key missing from {parent}"), "count(*)"
                )
            )
    return reduce(DataFrame.union, check_results).filter("n > 0")


def enforce_constraints(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> None:
    """Raise :class:`ConstraintError` if any constraint is violated."""
    violations = sorted(find_violations(tables, constraints).collect())
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{row.table_name}: {row.problem} ({row.n})" for row in violations
            )
        )
