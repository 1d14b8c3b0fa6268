"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

The corpus is partitioned so that identical strings land in the same block (see :mod:`portalyard.llm.segments`), and
blocks are packed into shards. A suffix array is built for each shard by induced sorting. If two adjacent suffixes have
a long enough common prefix, both are the start of a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from portalyard.llm.findings import Span, uncovered_segments, with_spans_applied
from portalyard.llm.hashing import counts_to_offsets, utf8_bytes
from portalyard.llm.induced_sort import permuted_lcp_array, phi_array, suffix_array
from portalyard.llm.segments import (
    BLOCK_UNITS,
    SegmentMatches,
    RepeatRule,
    Fragment,
    find_repeated_spans,
)

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def _spans_by_segment(
    start_mask: np.ndarray, bounds: np.ndarray, window: int
) -> list[list[Span]]:
    """Return, for each segment, the spans covered by runs of windows whose starts are set in ``start_mask``."""
    edges = np.flatnonzero(np.diff(start_mask, prepend=False))
    segment_ids = np.searchsorted(bounds, edges[::2], side="right") - 1
    starts = edges[::2] - bounds[segment_ids]
    ends = edges[1::2] - bounds[segment_ids] + window - 1
    spans: list[list[Span]] = [[] for _ in bounds[1:]]
    for segment_id, start, end in zip(
        segment_ids.tolist(), starts.tolist(), ends.tolist()
    ):
        spans[segment_id].append((start, end))
    return spans


def _search_shard(
    blocks: list[list[Fragment]], window: int
) -> Iterator[SegmentMatches]:
    segments = [segment for block in blocks for segment in block]
    bounds = counts_to_offsets([segment.length + 1 for segment in segments])
    text = (
        np.frombuffer(
            b"".join(segment.content + _SEPARATOR for segment in segments), np.uint8
        ).astype(np.uint16)
        + 1
    )
    text[-1] = 0

    suffixes = suffix_array(text)
    phi = phi_array(suffixes)
    remaining_bytes = np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(len(text))
    matches_previous = (
        np.minimum(permuted_lcp_array(text, phi), remaining_bytes) >= window
    )
    repeated = matches_previous.copy()
    repeated[phi[matches_previous]] = True

    # Identical windows are adjacent in the suffix array. Use the earliest in the text as the group's representative.
    repeated_suffixes = suffixes[repeated[suffixes]]
    redundant = repeated.copy()
    redundant[
        np.minimum.reduceat(
            repeated_suffixes, np.flatnonzero(~matches_previous[repeated_suffixes])
        )
    ] = False
    return map(
        SegmentMatches,
        segments,
        *(_spans_by_segment(mask, bounds, window) for mask in (repeated, redundant)),
    )


def _remove_byte_spans(text: bytes, runs: list[Span]) -> tuple[int, int, bytes]:
    kept_bytes = b"".join(uncovered_segments(text, runs))
    return len(text), len(text) - len(kept_bytes), kept_bytes


def remove_repeated_bytes(
    documents: DataFrame, window: int = 200, block_bytes: int = BLOCK_UNITS
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs at another position, in the same row or any other.

    All occurrences are removed, including overlapping ones and those in duplicate rows. Matches are computed on the
    original input and never cross document boundaries. IDs do not affect the result and need not be numeric.

    Adds ``n_bytes``, ``n_removed``, ``kept_bytes`` (binary, because a span may end inside a multi-byte character) and
    ``removed_spans`` (maximal spans, as zero-based byte offsets with exclusive ends).
    """
    rule = RepeatRule(
        window, utf8_bytes, bytes, bytes, first_stays=False, search=_search_shard
    )
    spans = find_repeated_spans(documents, rule, block_bytes)
    return with_spans_applied(
        documents,
        spans,
        _remove_byte_spans,
        "n_bytes bigint, n_removed bigint, kept_bytes binary",
    )
