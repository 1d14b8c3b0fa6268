"""Timestamp expressions for catalog metadata. All are independent of the session time zone."""

from __future__ import annotations

from portalyard.functions.sql import matches

_DATE = r"\d{4}-\d\d-\d\d"
_MINUTES = _DATE + r"[T ]\d\d:\d\d"
_SECONDS = _MINUTES + r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 date or datetime, assuming UTC unless it has an offset. Any other input gives null."""
    return f"""try_cast(CASE
        WHEN {matches(text, _SECONDS + _OFFSET)} THEN {text}
        WHEN {matches(text, _SECONDS)} THEN concat({text}, 'Z')
        WHEN {matches(text, _DATE)} THEN concat({text}, 'T00:00:00Z')
        WHEN {matches(text, _MINUTES)} THEN concat({text}, ':00Z')
        WHEN {matches(text, _MINUTES + _OFFSET)} THEN overlay({text} PLACING ':00' FROM 17 FOR 0)
    END AS TIMESTAMP_LTZ)"""


def utc_day_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to midnight UTC."""
    seconds = f"unix_seconds({timestamp})"
    return f"timestamp_seconds({seconds} - pmod({seconds}, 86400))"
