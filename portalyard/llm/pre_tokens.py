"""Pre-tokenization for byte pair encoding (BPE). Merges never cross pre-token boundaries."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Pre-tokenization pattern used by the published GPT-2-style byte-level vocabularies (about 50,000 tokens).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER = "\uffff"


def _new_unicode_char_class() -> str:
    """Build a character class of the letters and digits that ``regex`` recognizes but Arrow does not yet."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    new_chars = alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    code_points = np.sort([ord(character) for character in (*new_chars, _NONCHARACTER)])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


class PreTokenizer:
    """Splits text into pre-tokens using a regex pattern.

    The ``regex`` module adopts new Unicode versions sooner than Arrow and the common tokenizer libraries. To keep token
    ids consistent with those libraries, letters and digits that only ``regex`` recognizes are treated as unassigned.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        self._recent = regex.compile(_new_unicode_char_class())

    def _masked_matches(self, text: str) -> list[str]:
        matches = self._pattern.finditer(self._recent.sub(_NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each text as ``list<binary>``."""
        has_new_chars = pc.match_substring_regex(
            texts, self._recent.pattern
        ).to_pylist()
        splitters = (self._pattern.findall, self._masked_matches)
        pre_tokens = [
            splitters[needs_masking](text)
            for text, needs_masking in zip(texts.to_pylist(), has_new_chars)
        ]
        return pa.array(pre_tokens, pa.list_(pa.binary()))
