"""Vectorized 64-bit hashing of words and shingles, computed on Arrow buffers without per-word Python objects."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Lookup tables of word bytes: anything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class RaggedArray(NamedTuple):
    """One variable-length sequence per text, where row ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def split(self) -> list[np.ndarray]:
        """Split the values into one array per row."""
        bounds = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]


class WordBatch(NamedTuple):
    """A tokenized batch, holding the hash, byte length and first eight bytes (``heads``) of each word."""

    hashes: RaggedArray
    lengths: np.ndarray
    heads: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the UTF-8 bytes of each text."""
    texts = (
        texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    ).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> WordBatch:
    """Tokenize each text into maximal runs of ``word_bytes`` and hash each word."""
    data, text_offsets = utf8_bytes(texts)
    padded = data.tobytes() + bytes(8)
    in_word = np.frombuffer(b"\0" + padded[:-8].translate(word_bytes) + b"\0", bool)
    continues_word = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    lengths = ends - starts

    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    heads = uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * _GOLDEN)
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, counts)
        offsets = 8 * ranges(np.ones_like(counts), counts)
        blocks = (
            uint64_view[starts[word_idx] + offsets]
            & BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(blocks + offsets.astype(np.uint64) * _FIRST),
            counts_to_offsets(counts)[:-1],
        )
    return WordBatch(
        RaggedArray(hashes, np.searchsorted(starts, text_offsets)), lengths, heads
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * _GOLDEN
    combined ^= combined >> np.uint64(29)
    combined += right
    combined *= _FIRST
    return combined


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` symbols, in ``O(log width)`` passes."""
    hashes = symbols.astype(np.uint64, copy=False)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = _combine_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has a single shingle of all its words. A text with no words has none.
    """
    hashes, offsets = words(pc.ascii_lower(texts)).hashes
    n_words = np.diff(offsets)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    starts = offsets + np.arange(len(offsets)) * (width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], n_words)] = hashes
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = RaggedArray(
        mix64(window_hashes(padded, width)[ranges(starts[:-1], counts)]),
        counts_to_offsets(counts),
    )
    return [
        sorted_hashes[run_starts(sorted_hashes)]
        for sorted_hashes in map(np.sort, shingles.split())
    ]


def to_list_array(sequences: list[np.ndarray]) -> pa.Array:
    """Convert sequences of 64-bit hashes to an Arrow array of type ``array<bigint>``."""
    values = (
        np.concatenate(sequences).view(np.int64) if sequences else np.zeros(0, np.int64)
    )
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets([len(seq) for seq in sequences]), pa.int32()), values
    )
