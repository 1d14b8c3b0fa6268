"""A Bloom filter of word windows (n-grams), used to rule out texts that contain none of them (Bloom, 1970)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from portalyard.llm.hashing import RaggedArray, mix64, ranges, window_hashes

MAX_BYTES = 64 << 20

# A text needs one lookup per word, so the false positive rate per lookup must be very low: about one in a million.
_BYTES_PER_WINDOW, _PROBES = 4, 12


def _windows(
    words: RaggedArray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each window of ``width`` words in the selected texts."""
    counts = np.maximum(np.diff(words.bounds)[text_indices] - width + 1, 0)
    return (
        np.repeat(text_indices, counts),
        window_hashes(words.values, width)[ranges(words.bounds[text_indices], counts)],
    )


def hash_windows_by_width(
    words: RaggedArray, widths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(width, text indices, window hashes)`` for each distinct width, covering the texts with that width."""
    for width in np.unique(widths).tolist():
        yield width, *_windows(words, np.flatnonzero(widths == width), width)


class WindowFilter:
    """A Bloom filter sized for ``n_windows``, capped at :data:`MAX_BYTES`. Overfilling only adds false positives."""

    def __init__(self, n_windows: int) -> None:
        self._bits = np.zeros(
            min(MAX_BYTES, _BYTES_PER_WINDOW * n_windows + 1), np.uint8
        )
        self._widths: set[int] = set()

    def _places(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and bit mask of each hash for the given probe."""
        bit_indices = (
            mix64(hashes + np.uint64(probe)) % np.uint64(8 * len(self._bits))
        ).view(np.int64)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)

    def add(self, words: RaggedArray, widths: np.ndarray) -> None:
        """Add all windows of texts given as word hashes. ``widths`` holds the window width for each text."""
        for width, _, hashes in hash_windows_by_width(words, widths):
            self.add_hashes(hashes, {width})

    def add_hashes(self, hashes: np.ndarray, widths: set[int]) -> None:
        """Add windows of the given ``widths``, already hashed by :func:`hash_windows_by_width`."""
        self._widths |= widths
        for probe in range(_PROBES):
            np.bitwise_or.at(self._bits, *self._places(hashes, probe))

    def merge(self, other: WindowFilter) -> WindowFilter:
        """Merge a filter of the same size into this one and return ``self``."""
        self._bits, self._widths = (
            self._bits | other._bits,
            self._widths | other._widths,
        )
        return self

    def candidates(self, words: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per width, the text indices and hashes of windows that may be in the filter. No false negatives."""
        for width in self._widths:
            text_indices, hashes = _windows(
                words, np.arange(len(words.bounds) - 1), width
            )
            for probe in range(_PROBES):
                byte_offsets, masks = self._places(hashes, probe)
                matches = np.flatnonzero(self._bits[byte_offsets] & masks)
                text_indices = text_indices[matches]
                hashes = hashes[matches]
            yield text_indices, hashes

    def may_hit(self, words: RaggedArray) -> np.ndarray:
        """Return a mask of the texts that may contain a window in the filter. No false negatives."""
        is_candidate = np.zeros(len(words.bounds) - 1, bool)
        for text_indices, _ in self.candidates(words):
            is_candidate[text_indices] = True
        return is_candidate
