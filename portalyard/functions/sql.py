"""Helpers for quoting and composing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of string literals."""
    return ", ".join(literal(value) for value in values)


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def map_lookup(key: str, mapping: Mapping[str, str], default: str) -> str:
    """Look up ``key`` in ``mapping``, falling back to ``default`` for an unknown or null key."""
    if not mapping:
        return literal(default)
    cases = " ".join(
        f"WHEN {literal(source)} THEN {literal(target)}"
        for source, target in mapping.items()
    )
    return f"CASE {key} {cases} ELSE {literal(default)} END"


def length_of(array: str) -> str:
    """Return the length of an array, or 0 if it is null."""
    return f"coalesce(array_size({array}), 0)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def bag_fingerprint(columns: str, where: str = "true") -> str:
    """Build an order-independent aggregate hash that is equal for groups with the same multiset of rows.

    It combines the row count with the sums of two independent 64-bit hashes of ``columns``.
    """
    hash_sums = (
        f"string(sum(CAST(xxhash64({seed}, {columns}) AS DECIMAL(20, 0))) FILTER (WHERE {where}))"
        for seed in (1, 2)
    )
    return f"concat_ws(':', string(count_if({where})), {', '.join(hash_sums)})"


def set_fingerprint(columns: str, where: str = "true") -> str:
    """Build a cheaper, XOR-based :func:`bag_fingerprint` for groups without duplicate rows."""
    hash_xors = (
        f"string(bit_xor(xxhash64({seed}, {columns})) FILTER (WHERE {where}))"
        for seed in (1, 2)
    )
    return f"concat_ws(':', string(count_if({where})), {', '.join(hash_xors)})"


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for DataFrame methods that do not accept SQL strings, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Catalyst inlines a projected expression into every filter and lambda that references it. It never inlines a
    generator, so the expression is wrapped in one.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
