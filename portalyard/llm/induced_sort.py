"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays.

The input text must be an array of small non-negative integers terminated by a unique 0 sentinel.
"""

from __future__ import annotations

import numpy as np

from portalyard.llm.hashing import counts_to_offsets, ranges


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, in linear time."""
    counts = np.bincount(text)
    if len(counts) == len(text) and counts.all():
        sa = np.empty(len(text), np.int64)
        sa[text] = np.arange(len(text))
        return sa
    is_s_type = _classify_s_type(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type, counts)

    substring_order = sorter.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = np.cumsum(is_lms)[substring_order[is_lms[substring_order]]] - 1
    return sorter.induce(
        lms_positions[
            suffix_array(_name_lms_substrings(text, lms_positions, lms_order))
        ]
    )


def _classify_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols is S-type if a larger symbol follows it."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_run = np.append(text[run_ends] < text[run_ends + 1], True)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS (leftmost S-type) substring, given their sort order ``lms_order``."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[lms_order]
    differs = np.append(False, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~differs)[1:]
    if len(same_length):
        current, previous = (
            text[ranges(starts[same_length - lag], lengths[same_length])]
            for lag in (0, 1)
        )
        differs[same_length] = np.logical_or.reduceat(
            current != previous, counts_to_offsets(lengths[same_length])[:-1]
        )
    names = np.empty(len(lms_positions), np.min_scalar_type(len(lms_positions)))
    names[lms_order] = np.cumsum(differs)
    return names


class _InducedSorter:
    """Induces the order of all suffixes of a text from the order of its LMS suffixes."""

    def __init__(
        self, text: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray
    ) -> None:
        self.text = text
        self.buckets = counts_to_offsets(counts)
        # The symbol preceding each position if it is L-type (larger_before) or S-type (smaller_before), otherwise 0.
        self.larger_before = [0, *(text * ~is_s_type)[:-1].tolist()]
        self.smaller_before = [0, *(text * is_s_type)[:-1].tolist()]

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Place ``sorted_lms`` at the bucket tails, then induce the L-type suffixes followed by the S-type suffixes."""
        symbols = self.text[sorted_lms]
        cumulative_counts = np.cumsum(np.bincount(symbols))
        initial_sa = np.zeros(len(self.text), np.int64)
        initial_sa[
            self.buckets[1:][symbols]
            - cumulative_counts[symbols]
            + np.arange(len(sorted_lms))
        ] = sorted_lms

        # Each scan writes to slots it has yet to visit. Empty slots hold position 0, which has no preceding symbol.
        sa = initial_sa.tolist()
        cursors = self.buckets[:-1].tolist()
        prev_symbols = self.larger_before
        for position in sa:
            if symbol := prev_symbols[position]:
                sa[cursors[symbol]] = position - 1
                cursors[symbol] += 1
        cursors = self.buckets[1:].tolist()
        prev_symbols = self.smaller_before
        for position in reversed(sa):
            if symbol := prev_symbols[position]:
                cursors[symbol] -= 1
                sa[cursors[symbol]] = position - 1
        return np.array(sa, np.int64)


def phi_array(sa: np.ndarray) -> np.ndarray:
    """Map each position to its predecessor in the suffix array. The smallest suffix wraps around to the largest."""
    phi = np.empty_like(sa)
    phi[sa] = np.roll(sa, 1)
    return phi


def permuted_lcp_array(text: np.ndarray, phi: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each suffix and its predecessor in ``phi``.

    If both suffixes are preceded by the same symbol, the value is that of the previous position minus one. Only the
    remaining, irreducible values are computed by direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(text))
    match_ends = positions.copy()
    active = np.flatnonzero(text[positions - 1] != text[phi - 1])
    cursor, phi_cursor = active, phi[active]
    while len(active):
        match_ends[active] = cursor
        is_match = text[cursor] == text[phi_cursor]
        active = active[is_match]
        cursor = cursor[is_match] + 1
        phi_cursor = phi_cursor[is_match] + 1
    return np.maximum.accumulate(match_ends) - positions
