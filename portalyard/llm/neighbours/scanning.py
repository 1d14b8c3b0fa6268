"""Exact nearest neighbour search between a bounded group of queries and a bounded block of vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from portalyard.llm.hashing import run_starts
from portalyard.llm.neighbours.graph import compute_distances

CANDIDATE_SCHEMA = (
    "query_id bigint, query_hash bigint, score double, vec_id bigint, vec_hash bigint"
)

_CANDIDATE_COLUMNS = [column.split()[0] for column in CANDIDATE_SCHEMA.split(",")]
_MAX_BUFFERED_CANDIDATES = 1 << 20


class Vectors(NamedTuple):
    """Double-precision vectors, each identified by its id and hash."""

    ids: np.ndarray
    hashes: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> Vectors:
        """Build from a non-empty struct array with ``vec_id``, ``vec_hash`` and ``embedding`` fields."""
        matrix = (
            rows.field("embedding")
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
            .astype(float)
        )
        return cls(
            rows.field("vec_id").to_numpy(), rows.field("vec_hash").to_numpy(), matrix
        )


def scan(tiles: Iterable[tuple[Vectors, Vectors]], k: int) -> Iterator[pa.RecordBatch]:
    """Yield :data:`CANDIDATE_SCHEMA` batches that include each query's ``k`` nearest points with a different id."""
    buffer: list[list[np.ndarray]] = []
    n_buffered = 0
    for queries, points in tiles:
        buffer.append(_select_candidates(queries, points, k))
        n_buffered += len(buffer[-1][0])
        if n_buffered >= _MAX_BUFFERED_CANDIDATES:
            yield _best(buffer, k)
            buffer, n_buffered = [], 0
    if buffer:
        yield _best(buffer, k)


def _select_candidates(queries: Vectors, points: Vectors, k: int) -> list[np.ndarray]:
    """Rank all pairs with a matrix product, then compute exact distances for the top ``k`` within rounding error."""
    shifted_queries = queries.matrix - points.matrix[0]
    shifted_points = points.matrix - points.matrix[0]
    query_sq_norms = np.square(shifted_queries).sum(axis=1)
    point_sq_norms = np.square(shifted_points).sum(axis=1)
    approx_scores = point_sq_norms - 2 * shifted_queries @ shifted_points.T
    tolerance = (
        8
        * np.finfo(float).eps
        * shifted_queries.shape[1]
        * (query_sq_norms + point_sq_norms.max())
    )
    non_self_scores = np.where(
        queries.ids[:, None] == points.ids, np.inf, approx_scores
    )
    kth = min(k, len(shifted_points)) - 1
    thresholds = np.partition(non_self_scores, kth)[:, kth] + tolerance
    query_indices, point_indices = np.nonzero(~(approx_scores > thresholds[:, None]))
    scores = compute_distances(
        queries.matrix, query_indices, points.matrix, point_indices
    ).distances
    return [
        queries.ids[query_indices],
        queries.hashes[query_indices],
        scores,
        points.ids[point_indices],
        points.hashes[point_indices],
    ]


def _best(buffer: list[list[np.ndarray]], k: int) -> pa.RecordBatch:
    """Keep each query's top ``k`` distinct candidates. Self-matches are kept uncounted, as they may have duplicates."""
    columns = [np.concatenate(chunks) for chunks in zip(*buffer)]
    order = np.lexsort(columns[::-1])
    query_ids, query_hashes, _, ids, hashes = columns = [
        column[order] for column in columns
    ]
    is_query_start = run_starts(query_ids) | run_starts(query_hashes)
    is_distinct = is_query_start | run_starts(ids) | run_starts(hashes)
    is_counted = is_distinct & (ids != query_ids)
    n_preceding = np.cumsum(is_counted) - is_counted
    keep_mask = is_distinct & (
        n_preceding - np.maximum.accumulate(n_preceding * is_query_start) < k
    )
    return pa.record_batch(
        [column[keep_mask] for column in columns], _CANDIDATE_COLUMNS
    )
