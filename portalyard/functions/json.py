"""Strict JSON parsing.

On its own, ``from_json`` stops after the first value and returns partial results for malformed input, so a
download with trailing garbage would appear valid. This module embeds the text in a wrapper object that is only
valid around exactly one well-formed value. The wrapper key is randomly generated so that input cannot spoof it, and
the wrapper is parsed as a map so that any injected member is detected.
"""

from __future__ import annotations

import secrets

from portalyard.functions.sql import let, literal

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_WRAPPER_KEY = f"k{secrets.token_hex(8)}"
_WRAPPED_VALUES = f"_frame.{_WRAPPER_KEY}['value']"
_HAS_WRAPPER_KEYS = (
    f"map_keys(_frame.{_WRAPPER_KEY}) = array('value', '{_WRAPPER_KEY}')"
)
_WRAPPER_IS_VALID = (
    f"(_frame.fault IS NULL AND {_HAS_WRAPPER_KEYS} AND size({_WRAPPED_VALUES}) = 1)"
)


def _parse_wrapped(text: str, value_type: str) -> str:
    schema = literal(f"{_WRAPPER_KEY} map<string, array<{value_type}>>, fault string")
    return f"""from_json(concat('{{"{_WRAPPER_KEY}":{{"value":[', {text}, '],"{_WRAPPER_KEY}":[]}}}}'), {schema}, {_STRICT_OPTIONS})"""


def try_decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return f"try_validate_utf8(CAST({content} AS STRING))"


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one valid JSON value. Returns false for null."""
    return let(
        "_frame",
        _parse_wrapped(text, "string"),
        f"coalesce({_WRAPPER_IS_VALID}, false)",
    )


def parse_json(text: str, struct_type: str, on_mismatch: str | None = None) -> str:
    """Parse ``text`` as ``struct_type``, or return null if it is not valid JSON.

    Text that matches the schema is parsed once. Valid JSON with a type mismatch falls back to the slower
    ``on_mismatch`` expression, which by default sets the mismatched field to null.
    """
    on_mismatch = on_mismatch or f"from_json({text}, {literal(struct_type)})"
    case_expr = f"CASE WHEN {_WRAPPER_IS_VALID} THEN {_WRAPPED_VALUES}[0] WHEN {is_json(text)} THEN {on_mismatch} END"
    return let("_frame", _parse_wrapped(text, struct_type), case_expr)


def extract_results(text: str) -> str:
    """Extract the elements of a response's ``results`` array as JSON strings, or null if there is no such array."""
    return f"{parse_json(text, 'struct<results:array<string>>', on_mismatch='NULL')}.results"


def results(text: str, element_type: str) -> str:
    """Parse a response's ``results`` array into structs. A schema mismatch in one element does not affect the rest."""
    per_element_fallback = (
        f"named_struct('results', transform(from_json({text}, 'results array<string>').results, "
        f"_element -> from_json(_element, {literal(element_type)})))"
    )
    return f"{parse_json(text, f'struct<results:array<{element_type}>>', per_element_fallback)}.results"
