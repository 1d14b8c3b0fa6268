"""Content-defined chunking: split bytes so that an edit changes only the nearby chunks.

A rolling gear hash covers the last 32 bytes, and a chunk may end where its top bits are zero. Chunks below the target
size require more zero bits than those above it, which keeps sizes near the target (FastCDC; Xia et al., 2016).
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from portalyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_PIECE = 64
TARGET_PIECE = 256
MAX_PIECE = 16_384

_WINDOW_BYTES = 32
_HASH_BLOCK_BYTES = 1 << 17

# One fixed pseudorandom number per byte value. Changing these breaks deduplication against already archived chunks.
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit ``hash = 2 * hash + gear[byte]`` after each byte by doubling the window five times."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(window_size)
        window_size *= 2
    return hashes


def piece_sizes(content: bytes, target_size: int = TARGET_PIECE) -> list[int]:
    """Return consecutive chunk sizes, each from :data:`MIN_PIECE` to :data:`MAX_PIECE`; the last may be smaller."""
    data = np.frombuffer(content, np.uint8)
    strict_boundaries = []
    loose_boundaries = []
    for start in range(0, len(data), _HASH_BLOCK_BYTES):
        overlap = min(start, _WINDOW_BYTES)
        hashes = rolling_hashes(data[start - overlap : start + _HASH_BLOCK_BYTES])[
            overlap:
        ]
        strict_boundaries += (
            np.flatnonzero(hashes < 2**31 // target_size) + start + 1
        ).tolist()
        loose_boundaries += (
            np.flatnonzero(hashes < 2**33 // target_size) + start + 1
        ).tolist()

    def find_boundary(boundaries: list[int], min_offset: int) -> int:
        index = bisect_left(boundaries, min_offset)
        return boundaries[index] if index < len(boundaries) else len(data)

    sizes, offset = [], 0
    while offset < len(data):
        end = min(
            find_boundary(strict_boundaries, offset + MIN_PIECE),
            find_boundary(loose_boundaries, offset + target_size),
            offset + MAX_PIECE,
        )
        sizes.append(end - offset)
        offset = end
    return sizes


def content_defined_chunks(content: str, target_size: int = TARGET_PIECE) -> Column:
    """Return the 1-based ``start`` and the ``size`` of each chunk of a non-null binary column."""
    if not MIN_PIECE <= target_size <= MAX_PIECE:
        raise ValueError(
            f"the target size must be from {MIN_PIECE} to {MAX_PIECE} bytes"
        )

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for blob in (blob for batch in batches for blob in batch):
            sizes = np.array(piece_sizes(blob.as_buffer(), target_size), np.int32)
            chunks = pa.StructArray.from_arrays(
                [sizes.cumsum(dtype=np.int32) - sizes + 1, sizes], ["start", "size"]
            )
            yield pa.ListArray.from_arrays([0, len(sizes)], chunks)

    return F.arrow_udf(compute_chunks, "array<struct<start: int, size: int>>")(content)
