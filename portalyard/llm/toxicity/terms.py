"""Term feature extraction for lexicons and classifiers.

A *term* is a lower-cased word or one of its stems, the first four to eight bytes of a longer word. Stems let one
feature match all inflections, in any language. A *term feature* (``cues``) pairs a term with a minimum occurrence
count of one, two or three.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portalyard.llm.batches import slice_by_bytes
from portalyard.llm.hashing import (
    ALPHANUMERIC,
    BYTE_MASKS,
    WordBatch,
    mix64,
    run_starts,
    words,
)

_STEM_BYTES = range(4, 9)
_LEVELS, _LEVEL_BITS = 3, np.uint64(2)
# Term hashes are truncated so that the text's index within its slice can be packed into the same 64 bits.
_TERM_BITS = np.uint64(44)
_FILTER_MASK = np.uint64((1 << 18) - 1)


class TermFeatures(NamedTuple):
    """Sparse text-feature pairs: feature ``cues[i]`` occurs in the text at index ``texts[i]``."""

    texts: np.ndarray
    cues: np.ndarray

    def numbered(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary index of each occurrence of a feature in the sorted ``vocabulary``."""
        indices = vocabulary.searchsorted(self.cues)
        in_vocabulary = (
            np.append(vocabulary, np.uint64(2**64 - 1))[indices] == self.cues
        )
        return self.texts[in_vocabulary], indices[in_vocabulary]


def _words(texts: pa.Array) -> WordBatch:
    return words(pc.utf8_lower(texts), ALPHANUMERIC)


def _encode_terms(hashes: np.ndarray, of_words: bool) -> np.ndarray:
    """Encode hashes as terms. The lowest bit is 1 for a whole word and 0 for a stem."""
    return hashes >> (np.uint64(65) - _TERM_BITS) << np.uint64(1) | np.uint64(of_words)


def is_whole_word(features: np.ndarray) -> np.ndarray:
    """Return a mask of the features whose term is a whole word rather than a stem."""
    return (features >> _LEVEL_BITS & np.uint64(1)).astype(bool)


def with_count_features(features: np.ndarray) -> np.ndarray:
    """Return ``features`` plus the features for higher occurrence counts of the same terms, sorted."""
    terms = features >> _LEVEL_BITS << _LEVEL_BITS
    levels = np.arange(_LEVELS, dtype=np.uint64)
    return np.unique(np.maximum(terms[:, None] + levels, features[:, None]))


def word_features(lexicon: Iterable[str]) -> np.ndarray:
    """Return all whole-word features for the words in ``lexicon``, sorted."""
    hashes = _words(pa.array(list(lexicon), pa.string())).hashes.values
    return with_count_features(_encode_terms(hashes, of_words=True) << _LEVEL_BITS)


class TermFeatureExtractor:
    """Extracts all term features or, much faster, only those in ``vocabulary`` plus a few false positives."""

    def __init__(self, vocabulary: np.ndarray | None = None) -> None:
        self._may_be_wanted = np.full(int(_FILTER_MASK) + 1, vocabulary is None)
        if vocabulary is not None:
            self._may_be_wanted[vocabulary >> _LEVEL_BITS & _FILTER_MASK] = True

    def find(self, texts: pa.Array) -> TermFeatures:
        """Extract the term features of non-null texts."""
        parts = [TermFeatures(np.zeros(0, np.int32), np.zeros(0, np.uint64))]
        parts += [self._find(texts[rows], rows.start) for rows in slice_by_bytes(texts)]
        return TermFeatures(*map(np.concatenate, zip(*parts)))

    def _find(self, texts: pa.Array, offset: int) -> TermFeatures:
        tokens = _words(texts)
        text_bits = tokens.hashes.owners().astype(np.uint64) << _TERM_BITS
        occurrences = [
            self._placed(text_bits, _encode_terms(tokens.hashes.values, of_words=True))
        ]
        for n_bytes in _STEM_BYTES:
            long_enough = np.flatnonzero(tokens.lengths > n_bytes)
            stems = _encode_terms(
                mix64(tokens.heads[long_enough] & BYTE_MASKS[n_bytes]), of_words=False
            )
            occurrences.append(self._placed(text_bits[long_enough], stems))
        sorted_keys = np.sort(np.concatenate(occurrences))
        positions = np.arange(len(sorted_keys))
        levels = positions - np.maximum.accumulate(positions * run_starts(sorted_keys))
        sorted_keys = sorted_keys[levels < _LEVELS]
        levels = levels[levels < _LEVELS].astype(np.uint64)
        text_indices = sorted_keys >> _TERM_BITS
        features = (sorted_keys ^ text_indices << _TERM_BITS) << _LEVEL_BITS | levels
        return TermFeatures(text_indices.astype(np.int32) + offset, features)

    def _placed(self, text_bits: np.ndarray, terms: np.ndarray) -> np.ndarray:
        matches = np.flatnonzero(
            self._may_be_wanted[(terms & _FILTER_MASK).view(np.int64)]
        )
        return text_bits[matches] | terms[matches]
