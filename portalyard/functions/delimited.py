"""Parse and serialize individual CSV and TSV records.

A field that starts with a double quote is quoted: embedded quotes are escaped by doubling, and the closing quote must
directly precede a delimiter or the end of the record. Any other quote is literal. An empty field is null unless quoted.
``from_csv`` is unsuitable because it requires a fixed column count and silently repairs malformed quoting.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from portalyard.functions.sql import let, literal, matches

# Candidate delimiters for format detection, most likely first.
DELIMITERS = (",", "\t", ";", "|")

# Possessive quantifiers keep matching linear and avoid stack overflows on arbitrarily long cells.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'


def _field_pattern(delimiter: str) -> str:
    return f'(?:"{_QUOTED_CONTENT}"|(?!")[^{delimiter}]*+)'


def _escape_delimiter(delimiter: str) -> str:
    return rf"\x{{{ord(delimiter):x}}}" if delimiter not in ",\t" else delimiter


def is_well_formed(record: str, delimiter: str) -> str:
    """Check whether the record's quoting is valid."""
    sep = _escape_delimiter(delimiter)
    record_pattern = f"{_field_pattern(sep)}(?:{sep}{_field_pattern(sep)})*+"
    return f"""(NOT contains({record}, '"') OR {matches(record, record_pattern)})"""


def split_fields(record: str, delimiter: str) -> str:
    """Split the record into unquoted fields, or return null if it is malformed."""
    sep = _escape_delimiter(delimiter)
    simple_split = f"transform(split({record}, {literal(sep)}), _field -> IF(_field = '', NULL, _field))"
    # If no field matches, the pattern captures a lone quote as a sentinel, which is never a well-formed field.
    next_field_pattern = literal(
        rf'(?s)\G({_field_pattern(sep)}(?={sep})|")(?:{sep}|.*+)'
    )
    unquoted_fields = """transform(_raw, _field -> CASE
        WHEN startswith(_field, '"') THEN replace(substring(_field, 2, length(_field) - 2), '""', '"')
        WHEN _field != '' THEN _field
    END)"""
    quote_aware_split = let(
        "_raw",
        f"regexp_extract_all(concat({record}, {literal(delimiter)}), {next_field_pattern}, 1)",
        f"""IF(array_contains(_raw, '"'), NULL, {unquoted_fields})""",
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, {simple_split})"""


def make_field_splitter(delimiter: str) -> Callable[[str], list[str | None] | None]:
    """Return a Python equivalent of :func:`split_fields` for readers that already hold the records in memory."""
    sep = re.escape(delimiter)
    field_regex = re.compile(f"({_field_pattern(sep)}){sep}")
    record_regex = re.compile(f"(?:{_field_pattern(sep)}{sep})*+")

    def split_record(record: str) -> list[str | None] | None:
        if '"' not in record:
            return [field or None for field in record.split(delimiter)]
        if not record_regex.fullmatch(record + delimiter):
            return None
        raw_fields = field_regex.findall(record + delimiter)
        return [
            field[1:-1].replace('""', '"') if field.startswith('"') else field or None
            for field in raw_fields
        ]

    return split_record


def line_patterns(delimiter: str) -> tuple[str, str, str]:
    """Return regexes for full lines that open a multiline quoted field, leave one open, and close one.

    The first matches a record's first line. A continuation line that matches neither of the other two is malformed.
    """
    if len(delimiter) != 1 or not delimiter.isascii():
        raise ValueError(
            f"the delimiter must be one ASCII character, not {delimiter!r}"
        )
    sep = rf"\x{ord(delimiter):02x}"
    opening_pattern = f'(?:{_field_pattern(sep)}{sep})*+"{_QUOTED_CONTENT}'
    return (
        opening_pattern,
        f'{_QUOTED_CONTENT}(?:"{sep}{opening_pattern})?',
        rf'{_QUOTED_CONTENT}"(?:{sep}{_field_pattern(sep)})*+\r?',
    )


def join_fields(cells: str, delimiter: str) -> str:
    """Serialize an array of cells as a record that round-trips through :func:`split_fields`."""
    needs_quotes = literal(rf'\A\z|[{_escape_delimiter(delimiter)}"\r\n]')
    return f"""array_join(
        transform({cells}, _cell -> IF(_cell RLIKE {needs_quotes}, concat('"', replace(_cell, '"', '""'), '"'), _cell)),
        {literal(delimiter)}, '')"""


def tsv_line(cells: str) -> str:
    """Serialize an array of cells as a TSV record."""
    return join_fields(cells, "\t")


def dispatch_on_delimiter(build_expr: Callable[[str, str], str], operand: str) -> str:
    """Apply one of this module's expression builders using each row's ``delimiter``, one of :data:`DELIMITERS`."""
    return f"CASE delimiter {' '.join(f'WHEN {literal(delimiter)} THEN {build_expr(operand, delimiter)}' for delimiter in DELIMITERS)} END"


def pad_or_truncate(fields: str, width: str) -> str:
    """Return exactly ``width`` cells, padding with nulls or dropping extra fields."""
    padded = f"concat({fields}, array_repeat(CAST(NULL AS STRING), {width} - size({fields})))"
    return f"IF(size({fields}) = {width}, {fields}, slice({padded}, 1, {width}))"
