"""Fuzzy matching of strings within one edit: an insertion, deletion, substitution or adjacent transposition."""

from __future__ import annotations

from portalyard.functions.sql import let


def deletion_hashes(text: str) -> str:
    """Hash ``text`` and each of its single-character deletion variants.

    Strings within one edit share at least one hash, so using the hashes as join keys avoids an all-pairs comparison.
    """
    deletion_variant = f"concat(left({text}, _at), substring({text}, _at + 2))"
    return f"array_distinct(transform(sequence(0, length({text})), _at -> xxhash64({deletion_variant})))"


def is_transposition(left: str, right: str) -> str:
    """Check whether two strings differ by exactly one swap of adjacent characters."""
    char_matches = (
        f"zip_with(split({left}, ''), split({right}, ''), (_a, _b) -> _a = _b)"
    )
    first_mismatch = f"int(array_position({char_matches}, false))"
    swapped = f"overlay({left} PLACING reverse(substring({left}, _at, 2)) FROM _at)"
    return let("_at", first_mismatch, f"_at > 0 AND {swapped} = {right}")


def typo_distance(left: str, right: str) -> str:
    """Return the Damerau-Levenshtein distance if it is 0 or 1, and null otherwise."""
    return f"coalesce(nullif(levenshtein({left}, {right}, 1), -1), IF({is_transposition(left, right)}, 1, NULL))"
