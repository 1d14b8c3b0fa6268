"""Indexable skip lists (Pugh, 1990) that map the rank of a text unit to its code point offset."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from portalyard.llm.hashing import RaggedArray

# Probability that a node is promoted to the next level.
_PROMOTION_PROBABILITY = 1 / 8


class SkipListLevel(NamedTuple):
    """Per-node arrays for one level: the ``units`` and ``code_points`` each link skips, and the node's index one level down."""

    units: np.ndarray
    code_points: np.ndarray
    down: np.ndarray | None


class SkipLists:
    """One skip list per text in a batch, built from the ``widths`` of its units in code points.

    The lists are stored contiguously in shared arrays, so a node's successor is the next entry in its level and lookups
    are vectorized across all lists. A text's head node appears in every level, so links never cross text boundaries.
    """

    def __init__(self, widths: RaggedArray, seed: int = 0) -> None:
        self.n_units = np.diff(widths.bounds)
        self.lanes = [
            SkipListLevel(np.ones(len(widths.values), np.int32), widths.values, None)
        ]
        rng = np.random.default_rng(seed)
        heads = widths.bounds[:-1][self.n_units > 0]
        while len((lower := self.lanes[-1]).units) > len(heads):
            is_promoted = (
                rng.integers(256, size=len(lower.units), dtype=np.uint8)
                < 256 * _PROMOTION_PROBABILITY
            )
            is_promoted[heads] = True
            down = np.flatnonzero(is_promoted)
            self.lanes.append(
                SkipListLevel(
                    np.add.reduceat(lower.units, down),
                    np.add.reduceat(lower.code_points, down),
                    down,
                )
            )
            heads = down.searchsorted(heads)
        self._top_nodes = np.cumsum(self.n_units > 0) - 1

    def offsets(self, text_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``ranks[i]`` units of the text at index ``text_ids[i]``.

        Each lookup follows a link if it does not overshoot the rank, and otherwise moves down a level.
        """
        if ((ranks < 0) | (ranks > self.n_units[text_ids])).any():
            raise IndexError("A rank lies outside its text.")
        remaining = ranks.astype(np.int64)
        offsets = np.zeros(len(ranks), np.int64)
        active = np.flatnonzero(remaining)
        nodes = self._top_nodes[text_ids[active]]
        for level in reversed(self.lanes):
            while (can_advance := level.units[nodes] <= remaining[active]).any():
                remaining[active[can_advance]] -= level.units[nodes[can_advance]]
                offsets[active[can_advance]] += level.code_points[nodes[can_advance]]
                still_active = remaining[active] > 0
                active = active[still_active]
                nodes = (nodes + can_advance)[still_active]
            if level.down is not None:
                nodes = level.down[nodes]
        return offsets
