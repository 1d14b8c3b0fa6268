"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import json
import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Json:
    """Matcher for any JSON string that parses to ``value``. ``Json(None)`` matches a SQL null."""

    value: object


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0, 0)
        if value is None or isinstance(value, Json) or value != value
        else (1, value)
    )


def rows_of(frame):
    """Collect a DataFrame's rows as sorted tuples. Timestamps are timezone-aware."""
    return sorted(map(plain, frame.toArrow().to_pylist()), key=_sort_key)


def _values_equal(actual, expected):
    if isinstance(expected, Json):
        return (
            actual is None
            if expected.value is None
            else json.loads(actual) == expected.value
        )
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or all(
            map(math.isnan, (actual, expected))
        )
    return actual == expected


def assert_rows(frame, expected):
    """Assert that a DataFrame has exactly the expected rows, including duplicates. Doubles use a rounding tolerance."""
    actual = rows_of(frame)
    expected = sorted(map(plain, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row!r}, expected {expected_row!r} ({len(actual)} and {len(expected)} rows)"
    extra = actual[len(expected) :]
    missing = expected[len(actual) :]
    assert (
        not extra and not missing
    ), f"surplus rows {extra[:3]}, missing rows {missing[:3]}"
