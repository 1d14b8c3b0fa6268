"""Tokenization for full-text search.

A token is a maximal run of letters, numbers or private-use characters, lowercased and with accents stripped from
Latin letters. There is no stemming or stop-word removal. Underscores and hyphens separate tokens.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import groupby

from portalyard.functions.sql import literal, literals

_TOKEN_RUN = r"[\p{L}\p{N}\p{Co}]+"
_SEPARATOR_RUN = r"[^\p{L}\p{N}\p{Co}]+"

# Lowercasing the dotted capital I produces this combining mark.
_DOT_ABOVE = "\u0307"


def _build_unaccent_map() -> dict[str, str]:
    """Map accented lowercase Latin letters to their NFD base letters. Sharp s, slashed o and the like have none."""
    letters = (chr(code) for code in range(0x00C0, 0x1F00))
    latin_letters = (
        letter
        for letter in letters
        if unicodedata.name(letter, "").startswith("LATIN SMALL")
    )
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in latin_letters
    }
    return {letter: base for letter, base in base_letters.items() if base != letter}


_UNACCENT_MAP = _build_unaccent_map()
_ACCENTED = "".join(_UNACCENT_MAP)
_UNACCENTED = "".join(_UNACCENT_MAP.values())


def _is_ascii(text: str) -> str:
    return f"octet_length({text}) = length({text})"


def fold(text: str) -> str:
    """Lowercase ``text`` and strip accents from Latin letters."""
    without_accents = f"translate(lower({text}), {literal(_ACCENTED + _DOT_ABOVE)}, {literal(_UNACCENTED)})"
    return f"IF({_is_ascii(text)}, lower({text}), {without_accents})"


def tokens(text: str) -> str:
    """Split ``text`` into an ordered array of tokens. Null input gives an empty array."""
    # Replace separators first, because a letter's lowercase form can depend on adjacent characters.
    space_separated = f"regexp_replace({text}, {literal(_SEPARATOR_RUN)}, ' ')"
    folded = f"translate(lower({space_separated}), {literal(_ACCENTED + _DOT_ABOVE)}, {literal(_UNACCENTED)})"
    return f"""CASE
        WHEN {text} IS NULL THEN array()
        WHEN {_is_ascii(text)} THEN regexp_extract_all(lower({text}), '[a-z0-9]+', 0)
        ELSE regexp_extract_all({folded}, '[^ ]+', 0)
    END"""


def normalize_words(text: str) -> str:
    """Join the tokens of ``text`` with spaces, so that ``Roof_Cost`` and ``roof cost`` compare equal."""
    return f"array_join({tokens(text)}, ' ')"


def search_terms(words: str) -> list[str]:
    """Return the distinct tokens of a search query, computed before planning so that scans can filter on them."""

    def is_token_char(character: str) -> bool:
        return unicodedata.category(character).startswith(("L", "N", "Co"))

    unaccent_table = str.maketrans(_ACCENTED, _UNACCENTED, _DOT_ABOVE)
    raw_tokens = (
        "".join(chars) for is_token, chars in groupby(words, is_token_char) if is_token
    )
    return list(
        dict.fromkeys(token.lower().translate(unaccent_table) for token in raw_tokens)
    )


def has_terms(text: str, terms: Sequence[str]) -> str:
    """Check whether ``text`` contains all ``terms`` as tokens. An empty term list matches nothing."""
    if not terms:
        return "false"
    # A cheap substring prefilter rejects most values before tokenization.
    may_match = f"(NOT {_is_ascii(text)} OR contains(lower({text}), {literal(max(terms, key=len))}))"
    return f"IF({may_match}, size(array_except(array({literals(terms)}), {tokens(text)})) = 0, false)"


def count_terms(text: str, terms: Sequence[str]) -> str:
    """Count the tokens of ``text`` that appear in ``terms``."""
    return (
        f"size(filter({tokens(text)}, _token -> _token IN ({literals(terms)})))"
        if terms
        else "0"
    )


def highlight(
    text: str, terms: Sequence[str], before: str = "<b>", after: str = "</b>"
) -> str:
    """Return the full ``text`` with tokens that match ``terms`` wrapped in markers, preserving case and accents."""
    return (
        highlight_expr(
            text, f"array({literals(terms)})", literal(before), literal(after)
        )
        if terms
        else text
    )


def has_terms_expr(text: str, terms: str) -> str:
    """Like :func:`has_terms`, but ``terms`` is a SQL array expression."""
    return f"coalesce(size({terms}) > 0 AND size(array_except({terms}, {tokens(text)})) = 0, false)"


def highlight_expr(text: str, terms: str, before: str, after: str) -> str:
    """Like :func:`highlight`, but the ``terms`` array and the markers are SQL expressions."""
    runs = f"regexp_extract_all({text}, {literal(f'{_TOKEN_RUN}|{_SEPARATOR_RUN}')}, 0)"
    highlighted = f"IF(array_contains({terms}, {fold('_run')}), concat({before}, _run, {after}), _run)"
    return f"array_join(transform({runs}, _run -> {highlighted}), '')"
