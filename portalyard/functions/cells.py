"""Type inference and casting for individual cells of delimited text.

Every cast is guarded by a regex, because Spark's casts also accept strings such as ``1d``, ``NaN`` and
``2020-1``, and reject integers written as ``1.0``.
"""

from __future__ import annotations

from portalyard.functions.sql import let, matches

CELL_CLASSES = ("null", "integer", "real", "text")

_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?+\d++"
NUMBER = f"{_MANTISSA}(?:{_EXPONENT})?+"
_POINT = rf"POINT \({NUMBER} {NUMBER}\)"
_SHORT_INTEGER = r"[+-]?+\d{1,18}+"
_INTEGER_CANDIDATE = rf"[+-]?+(?:\d++\.?+0*+|\.0++)|{_MANTISSA}{_EXPONENT}"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = _DATE + r"T\d\d:\d\d:\d\d"
_SHAPE_PUNCTUATION = " -.:/("


def trim_to_null(cell: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"IF(trim({cell}) = '', NULL, trim({cell}))"


def trim_array_to_null(cells: str) -> str:
    """Apply :func:`trim_to_null` to each element of an array."""
    return f"transform({cells}, _cell -> {trim_to_null('_cell')})"


def normalize_column_name(name: str) -> str:
    """Trim and lowercase a column name for comparison. Null becomes an empty string."""
    return f"coalesce(lower(trim({name})), '')"


def _starts_like_word(text: str) -> str:
    """Cheap pre-check that skips the regexes for most text: letters sort after digits, signs, periods and spaces."""
    return f"{text} >= ':'"


def is_numeric(value: str) -> str:
    """Check whether the value is a decimal literal with an optional exponent."""
    return f"(NOT {_starts_like_word(value)} AND {matches(value, NUMBER)})"


def as_number(value: str) -> str:
    """Cast a numeric value to the nearest double, or return null if it is not numeric."""
    return f"IF({is_numeric(value)}, try_cast({value} AS DOUBLE), NULL)"


def as_integer(value: str) -> str:
    """Losslessly cast a whole number (``007``, ``1.0``, ``1e3``) that fits in 64 bits to BIGINT, or return null."""
    significant_digits = (
        f"trim(BOTH '0' FROM regexp_replace({value}, '[eE].*|[^0-9]', ''))"
    )
    # This cast is lossless for values with at most 19 significant digits and a magnitude of at least 1.
    decimal_value = f"try_cast({value} AS DECIMAL(38, 19))"
    return f"""CASE
        WHEN {matches(value, _SHORT_INTEGER)} THEN try_cast({value} AS BIGINT)
        WHEN NOT {matches(value, _INTEGER_CANDIDATE)} THEN NULL
        WHEN {significant_digits} = '' THEN 0
        WHEN length({significant_digits}) > 19 OR abs(try_cast({value} AS DOUBLE)) < 1 THEN NULL
        WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS BIGINT)
    END"""


def as_point(value: str) -> str:
    """Parse a value in the exact WKT form ``POINT (lon lat)`` into a struct of ``lon`` and ``lat``, or return null."""
    coordinates = f"split(substring({value}, 8), '[ )]')"
    point = f"struct(try_cast({coordinates}[0] AS DOUBLE) AS lon, try_cast({coordinates}[1] AS DOUBLE) AS lat)"
    return (
        f"IF(startswith({value}, 'POINT') AND {matches(value, _POINT)}, {point}, NULL)"
    )


def as_date(value: str) -> str:
    """Parse a valid ``YYYY-MM-DD`` date, or return null."""
    return f"IF(octet_length({value}) = 10 AND {matches(value, _DATE)}, try_cast({value} AS DATE), NULL)"


def as_timestamp_ntz(value: str) -> str:
    """Parse a valid ``YYYY-MM-DDTHH:MM:SS`` timestamp without a time zone, or return null."""
    return f"IF(octet_length({value}) = 19 AND {matches(value, _TIME)}, try_cast({value} AS TIMESTAMP_NTZ), NULL)"


def cell_class(cell: str) -> str:
    """Classify the cell as one of :data:`CELL_CLASSES`. Numbers may have leading and trailing spaces."""
    trimmed = f"trim({cell})"
    return f"""CASE
        WHEN {cell} IS NULL THEN 'null'
        WHEN {_starts_like_word(cell)} THEN 'text'
        WHEN {matches(cell, _SHORT_INTEGER)} THEN 'integer'
        WHEN NOT {is_numeric(trimmed)} THEN 'text'
        WHEN {as_integer(trimmed)} IS NULL THEN 'real'
        ELSE 'integer'
    END"""


def typed_cell_fields(cell: str) -> dict[str, str]:
    """Return ``integer``, ``real`` and untrimmed ``text`` expressions. Only the one for the cell's type is non-null."""
    trimmed = f"trim({cell})"
    return {
        "integer": f"IF({is_numeric(trimmed)}, {as_integer(trimmed)}, NULL)",
        "real": f"IF({is_numeric(trimmed)} AND {as_integer(trimmed)} IS NULL, try_cast({trimmed} AS DOUBLE), NULL)",
        "text": f"IF({is_numeric(trimmed)}, NULL, {cell})",
    }


def typed_cell_struct(cell: str) -> str:
    """Convert a cell to a struct of ``text``, ``number``, ``real``, ``integer`` and ``class``. Null stays null.

    ``number`` holds any numeric cell as a double; ``real`` and ``integer`` are as in :func:`typed_cell_fields`. The
    structs sort numbers numerically and before all text, and compare equal for ``007`` and ``7.0``.
    """
    typed_fields = typed_cell_fields(cell)
    numeric_parts = f"struct({typed_fields['integer']} AS integer, {as_number(f'trim({cell})')} AS number)"
    cell_struct = f"""struct(
        IF(_parts.number IS NULL, {cell}, NULL) AS text,
        coalesce(double(_parts.integer), _parts.number) AS number,
        IF(_parts.integer IS NULL, _parts.number, NULL) AS real,
        _parts.integer AS integer,
        IF(_parts.number IS NULL, 'text', IF(_parts.integer IS NULL, 'real', 'integer')) AS class)"""
    return f"IF({cell} IS NULL, NULL, {let('_parts', numeric_parts, cell_struct)})"


def value_type(value: str) -> str:
    """Infer the narrowest type of a non-null value: ``integer``, ``real``, ``date``, ``timestamp`` or ``text``."""
    return f"""CASE
        WHEN {_starts_like_word(value)} THEN 'text'
        WHEN {matches(value, _SHORT_INTEGER)} THEN 'integer'
        WHEN {as_date(value)} IS NOT NULL THEN 'date'
        WHEN {as_timestamp_ntz(value)} IS NOT NULL THEN 'timestamp'
        WHEN {is_numeric(value)} THEN IF({as_integer(value)} IS NULL, 'real', 'integer')
        ELSE 'text'
    END"""


def value_shape_code(value: str) -> str:
    """Encode the value's format as a bitmask: whether it starts and ends like a word, and which punctuation it has."""
    tail = f"substring({value}, 2)"
    flags = [_starts_like_word(value), _starts_like_word(f"right({value}, 1)")]
    flags += [f"contains({tail}, '{char}')" for char in _SHAPE_PUNCTUATION]
    return f"({' + '.join(f'IF({flag}, {1 << bit}, 0)' for bit, flag in enumerate(flags))})"
