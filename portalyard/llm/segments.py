"""Partition a corpus into small blocks so that identical windows always land in the same block.

A *window* is a fixed number of consecutive units (words or bytes). Its *anchor* is the minimum hash of the shorter
n-grams within it (a minimizer; Schleimer, Wilkerson and Aiken, 2003), so identical windows have the same anchor. A
*segment* is the text covered by consecutive windows with one anchor, and a *block* is all segments with that anchor.

1. Identical texts are deduplicated: the first is kept for searching and the rest are marked as duplicates.
2. Anchors are counted without their text. A segment with a unique anchor contains no repeat and is not shuffled.
3. The remaining segments are grouped into blocks and searched. A skewed block, such as one for a line that appears in
   a third of all documents, is searched in *chunks* of bounded size (``n_shares`` is the chunk count).
4. One copy of each distinct window in a chunk remains *unresolved*, since it may match a window in another chunk. The
   unresolved pieces of text go through the same steps with longer anchors, which are more selective.
5. The few windows that are still unresolved are matched across chunks by aggregating on their digests.

As a result, no task holds more than one chunk, and no step has more rows than the corpus has windows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.llm.batches import (
    arrow_type,
    to_record_batch,
    to_row_tuples,
    slice_batches,
    sanitize_text,
)
from portalyard.llm.findings import DOCUMENT_KEY, Span, document_key, merge_spans
from portalyard.llm.hashing import (
    RaggedArray,
    counts_to_offsets,
    ranges,
    run_starts,
    window_hashes,
)
from portalyard.operators.joins import (
    join_salted,
    apply_bloom_filter,
    split_by_bloom_filter,
)
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize, materialize_and_release

BLOCK_UNITS = 100_000

# Maximum windows per segment. Only periodic text keeps the same anchor for longer than a window.
_SEGMENT_WINDOWS = 4096
_HASH_CHUNK_UNITS = 1 << 16
_SEARCH_BATCH_UNITS = 1 << 16
_COMBINE_BUFFER_BYTES = 8 << 20
_ROWS_PER_BATCH = 10_000

_PIECE_KEY = [*DOCUMENT_KEY, "content_hash"]
_LOCATION_SCHEMA = (
    "doc_id bigint, text_hash bigint, starts array<bigint>, length bigint"
)
_FRAGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, content binary"
_DIGEST_SCHEMA = f"{_LOCATION_SCHEMA}, digest binary"
_ROUTED_SCHEMA = f"block bigint, n_shares bigint, {_FRAGMENT_SCHEMA}"
_SEGMENT_SCHEMA = "anchor bigint, start bigint, end bigint, recurs boolean"
_SEGMENT_METADATA_SCHEMA = (
    f"{_DIGEST_SCHEMA}, content_hash bigint, segments array<struct<{_SEGMENT_SCHEMA}>>"
)


class Fragment(NamedTuple):
    """A run of ``length`` units at each offset in ``starts`` of a document. Null ``content`` marks a confirmed repeat."""

    doc_id: int
    text_hash: int
    starts: Sequence[int]
    length: int
    content: bytes | None


class SegmentMatches(NamedTuple):
    """The spans of a segment in which every window is ``repeated``, and the subset that is also ``redundant``.

    A window is redundant if an identical, non-redundant window represents it in all later comparisons.
    """

    segment: Fragment
    repeated: list[Span]
    redundant: list[Span]


@dataclass(frozen=True)
class RepeatRule:
    """Defines what counts as a repeat and how to search blocks for repeats.

    ``symbols`` hashes the units of a batch of texts, ``split`` splits one text into units and ``join`` concatenates
    units. With ``first_stays``, a window only counts as repeated if it also occurs under a smaller ``doc_id``.
    ``search`` takes a list of blocks, each sorted by ``doc_id``, and yields the matches for each segment in order.
    """

    window: int
    symbols: Callable[[pa.Array], RaggedArray]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    first_stays: bool
    search: Callable[[list[list[Fragment]], int], Iterator[SegmentMatches]]

    @property
    def is_repeated_copy(self) -> str:
        """SQL predicate for whether a row is a duplicate, given the ``count`` and ``first_id`` for its digest."""
        return "doc_id > first_id" if self.first_stays else "count > 1"


def find_repeated_spans(
    documents: DataFrame, rule: RepeatRule, block_units: int = BLOCK_UNITS
) -> DataFrame:
    """Return the key of each document with repeats and the ``spans`` of its repeated windows, which may overlap.

    ``block_units`` limits how much text is searched at once and does not affect the result.
    """
    if rule.window < 1:
        raise ValueError("A window needs at least one unit.")
    key = document_key(ordered=rule.first_stays)
    content = sanitize_text().cast("binary").alias("content")
    pieces, repeat_dfs = (
        repartition_small_scan(
            documents.select(*key, F.expr("array(0L) AS starts"), content)
        ),
        [],
    )
    for anchor_length in sorted(
        {max(1, rule.window // 3), rule.window - rule.window // 8}
    ):
        pieces = pieces.withColumn("content_hash", F.xxhash64("content"))
        metadata, duplicates = _deduplicate_pieces(
            _build_segment_metadata(pieces, rule, anchor_length), rule
        )
        candidates = _shared_segments(metadata, rule, block_units)
        routed = _extract_segments(
            apply_bloom_filter(pieces, candidates, "content_hash").join(
                candidates, _PIECE_KEY
            ),
            rule,
        )
        fragments = materialize_and_release(_search_blocks(routed, rule, block_units))
        repeat_dfs += [duplicates, fragments.filter("content IS NULL")]
        pieces = fragments.filter("content IS NOT NULL")
        if pieces.isEmpty():
            break
    else:
        repeat_dfs.append(_find_cross_chunk_repeats(pieces, rule))
    exploded_dfs = (
        df.select(*DOCUMENT_KEY, "length", F.explode("starts").alias("start"))
        for df in repeat_dfs
    )
    spans = F.expr("collect_set(struct(start, start + length AS end)) AS spans")
    return reduce(DataFrame.union, exploded_dfs).groupBy(*DOCUMENT_KEY).agg(spans)


def compute_segments(
    symbols: RaggedArray, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the segments of a batch of texts as arrays of text index, anchor, start, end and whether the anchor recurs.

    Windows are hashed in fixed-size slices, so memory use does not grow with text length.
    """
    for offset in range(0, len(symbols.values) or 1, _HASH_CHUNK_UNITS):
        chunk = RaggedArray(
            symbols.values[offset : offset + _HASH_CHUNK_UNITS + window - 1],
            symbols.bounds - offset,
        )
        yield _compute_chunk_segments(chunk, window, anchor_length)


def _compute_chunk_segments(
    symbols: RaggedArray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    hashes = window_hashes(symbols.values, anchor_length)
    min_hashes, covered = hashes, anchor_length
    while covered < window:
        step = min(covered - anchor_length + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    bounds = symbols.bounds
    is_boundary = np.append(run_starts(min_hashes), True)
    is_boundary[bounds[(0 <= bounds) & (bounds < len(min_hashes))]] = True
    edges = np.flatnonzero(is_boundary)
    text_ids = np.searchsorted(bounds, edges[:-1], side="right") - 1
    first = edges[:-1]
    last = np.minimum(edges[1:] - 1, bounds[text_ids + 1] - window)
    n_parts = np.maximum(0, (last - first) // _SEGMENT_WINDOWS + 1)
    first = np.repeat(first, n_parts) + _SEGMENT_WINDOWS * ranges(
        np.zeros_like(n_parts), n_parts
    )
    text_ids = np.repeat(text_ids, n_parts)
    last = np.minimum(np.repeat(last, n_parts), first + _SEGMENT_WINDOWS - 1)
    # If a window starts with its anchor and the next window has the same anchor, the anchor must occur twice.
    anchor_starts = np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
    recurs = anchor_starts.searchsorted(first) < anchor_starts.searchsorted(last)
    return (
        text_ids,
        min_hashes[first].view(np.int64),
        first - bounds[text_ids],
        last + window - bounds[text_ids],
        recurs,
    )


def _digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()[:16]


def _to_record_batches(
    rows: Iterable[tuple], columns: pa.StructType
) -> Iterator[pa.RecordBatch]:
    return (
        to_record_batch(batch_rows, pa.schema(columns))
        for batch_rows in batched(rows, _ROWS_PER_BATCH)
    )


def _build_segment_metadata(
    pieces: DataFrame, rule: RepeatRule, anchor_length: int
) -> DataFrame:
    """Replace the content of each piece of text with its ``length``, ``digest`` and ``segments``."""
    schema = pa.schema(arrow_type(_SEGMENT_METADATA_SCHEMA))
    segment_type = arrow_type(_SEGMENT_SCHEMA)

    def build_metadata(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols = rule.symbols(batch["content"])
        text_ids, *fields = map(
            np.concatenate, zip(*compute_segments(symbols, rule.window, anchor_length))
        )
        offsets = pa.array(
            counts_to_offsets(np.bincount(text_ids, minlength=len(batch))), pa.int32()
        )
        new_columns = {
            "length": np.diff(symbols.bounds),
            "digest": [_digest(content) for content in batch["content"].to_pylist()],
            "segments": pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, type=segment_type)
            ),
        }
        return pa.record_batch(
            [
                new_columns[name] if name in new_columns else batch[name]
                for name in schema.names
            ],
            schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for combined in slice_batches(batches, "content", _COMBINE_BUFFER_BYTES):
            yield pa.concat_batches(
                [
                    build_metadata(batch)
                    for batch in slice_batches([combined], "content", _HASH_CHUNK_UNITS)
                ]
            )

    return materialize(
        pieces.mapInArrow(process_partition, _SEGMENT_METADATA_SCHEMA).filter(
            f"length >= {rule.window:d}"
        )
    )


def _duplicate_digests(rows: DataFrame) -> DataFrame:
    """Return ``(digest, first_id, count)`` for each digest that occurs in more than one row."""
    digest_counts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    return materialize_and_release(digest_counts.filter("count > 1"))


def _deduplicate_pieces(
    outlines: DataFrame, rule: RepeatRule
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate segment metadata by digest. Return the representative rows and the rows that are repeated in full."""
    duplicate_counts = _duplicate_digests(outlines)
    candidates, unique_rows = split_by_bloom_filter(
        outlines, duplicate_counts, "digest"
    )
    joined = join_salted(
        candidates,
        duplicate_counts,
        ["digest"],
        "left",
        spread_by=DOCUMENT_KEY,
        key_counts=duplicate_counts,
    )
    marked = materialize_and_release(
        joined.withColumn("segments", F.expr("IF(doc_id > first_id, NULL, segments)"))
    )
    first_occurrences = marked.filter("segments IS NOT NULL").select(*outlines.columns)
    return unique_rows.union(first_occurrences), marked.filter(rule.is_repeated_copy)


def _shared_segments(
    outlines: DataFrame, rule: RepeatRule, block_units: int
) -> DataFrame:
    """Return each piece's ``segments`` whose anchor occurs more than once, along with their block's chunk count."""
    segments = outlines.select(*_PIECE_KEY, F.inline("segments"))
    is_shared = F.expr(
        "min(doc_id) < max(doc_id)"
        if rule.first_stays
        else "count(*) > 1 OR any(recurs)"
    )
    n_chunks = F.expr(f"ceil(sum(end - start) / {block_units:d}) AS n_shares")
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("count"), is_shared.alias("shared"), n_chunks
    )
    blocks = materialize_and_release(anchor_stats.filter("shared"))
    shared = join_salted(
        segments,
        blocks,
        ["anchor"],
        spread_by=[*_PIECE_KEY, "start"],
        key_counts=blocks,
    )
    segments_agg = F.expr(
        "collect_set(struct(anchor, n_shares, start, end)) AS segments"
    )
    return materialize_and_release(shared.groupBy(*_PIECE_KEY).agg(segments_agg))


def _merge_repeats(repeats: Iterable[Fragment]) -> Iterator[Fragment]:
    """Merge each document's repeated fragments into maximal runs."""
    spans_by_doc = defaultdict(list)
    for doc_id, text_hash, starts, length, _ in repeats:
        spans_by_doc[doc_id, text_hash] += [(start, start + length) for start in starts]
    for key, spans in spans_by_doc.items():
        yield from (
            Fragment(*key, [start], end - start, None)
            for start, end in merge_spans(spans)
        )


def _deduplicate_segments(
    segments: Iterable[Fragment], first_stays: bool
) -> tuple[list[Fragment], list[Fragment]]:
    """Deduplicate segments by content. Return those that still need searching and those known to be repeats."""
    by_content = defaultdict(list)
    to_search = []
    repeated = []
    for segment in segments:
        by_content[segment.content].append(segment)
    for content, copies in by_content.items():
        if len(copies) == 1:
            to_search += copies
        elif first_stays:
            first, starts_by_hash = min(copies), defaultdict(set)
            for copy in copies:
                if copy.doc_id == first.doc_id:
                    starts_by_hash[copy.text_hash].update(copy.starts)
                else:
                    repeated.append(copy)
            to_search += (
                first._replace(text_hash=text_hash, starts=sorted(starts))
                for text_hash, starts in starts_by_hash.items()
            )
        else:
            to_search.append(min(copies))
            repeated += copies
    return to_search, repeated


def _extract_segments(pieces: DataFrame, rule: RepeatRule) -> DataFrame:
    """Extract the content of each candidate segment, deduplicating within each batch before the shuffle."""
    routed_type = arrow_type(_ROUTED_SCHEMA)

    def extract_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        blocks, repeats = defaultdict(list), []
        for doc_id, text_hash, starts, content, segments in to_row_tuples(batch):
            units = rule.split(content)
            for block, n_chunks, start, end in map(dict.values, segments):
                location = [offset + start for offset in starts], end - start
                blocks[block, n_chunks].append(
                    Fragment(doc_id, text_hash, *location, rule.join(units[start:end]))
                )
        for block_key, segments in blocks.items():
            to_search, repeated = (
                _deduplicate_segments(segments, rule.first_stays)
                if segments[1:]
                else (segments, [])
            )
            yield from ((*block_key, *segment) for segment in to_search)
            repeats += repeated
        yield from ((None, None, *repeat) for repeat in _merge_repeats(repeats))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content", _COMBINE_BUFFER_BYTES // 4):
            yield from _to_record_batches(extract_batch(batch), routed_type)

    # Which duplicate is kept depends on batch boundaries, so sort to give a retried task the same batches.
    sorted_pieces = pieces.sortWithinPartitions(*_PIECE_KEY, "starts")
    return sorted_pieces.select(
        *DOCUMENT_KEY, "starts", "content", "segments"
    ).mapInArrow(process_partition, _ROUTED_SCHEMA)


def _may_have_internal_repeat(content: bytes, rule: RepeatRule) -> bool:
    """Check whether a segment could contain two identical windows, which requires the overlap of all its windows to recur."""
    if rule.first_stays:
        return False
    overlap = rule.join(rule.split(content)[-rule.window : rule.window])
    return content.find(overlap) != content.rfind(overlap)


def _split_into_chunks(
    segments: Iterable[Fragment], block_units: int
) -> Iterator[list[Fragment]]:
    """Group segments into chunks of at most ``block_units`` units. An oversized segment gets its own chunk."""
    chunk, n_units = [], 0
    for segment in segments:
        if chunk and n_units + segment.length > block_units:
            yield chunk
            chunk, n_units = [], 0
        chunk.append(segment)
        n_units += segment.length
    yield chunk


def _part(
    segment: Fragment, start: int, end: int, content: bytes | None = None
) -> Fragment:
    return Fragment(
        *segment[:2],
        [offset + start for offset in segment.starts],
        end - start,
        content,
    )


def _unresolved_pieces(
    segment: Fragment, redundant: list[Span], rule: RepeatRule
) -> Iterator[Fragment]:
    """Yield a fragment for each run of the segment's windows that are not contained in a ``redundant`` span."""
    units = rule.split(segment.content)
    overlap = rule.window - 1
    run_start = 0
    for start, stop in [
        *merge_spans((start, end - overlap) for start, end in redundant),
        (len(units) - overlap, 0),
    ]:
        if run_start < start:
            yield _part(
                segment,
                run_start,
                start + overlap,
                rule.join(units[run_start : start + overlap]),
            )
        run_start = stop


def _search_chunks(
    chunks: list[tuple[list[Fragment], bool]], rule: RepeatRule
) -> Iterator[Fragment]:
    """Yield the repeats in each chunk, plus the unresolved pieces of chunks that are not flagged as a whole block."""
    whole_block_flags = (
        is_whole_block for chunk, is_whole_block in chunks for _ in chunk
    )
    matches = rule.search([chunk for chunk, _ in chunks], rule.window) if chunks else ()
    for (segment, repeated, redundant), is_whole_block in zip(
        matches, whole_block_flags, strict=True
    ):
        yield from (_part(segment, *span) for span in merge_spans(repeated))
        if not is_whole_block:
            yield from _unresolved_pieces(segment, redundant, rule)


def _search_blocks(routed: DataFrame, rule: RepeatRule, block_units: int) -> DataFrame:
    """Repartition by block and chunk, then search each chunk. Rows with a null block are spread evenly and passed through."""
    fragment_type = arrow_type(_FRAGMENT_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Fragment]:
        pending, pending_units = [], 0
        for (block, n_chunks), rows in groupby(
            (row for batch in batches for row in to_row_tuples(batch)), itemgetter(0, 1)
        ):
            segments = (Fragment(*row[2:]) for row in rows)
            if block is None:
                yield from segments
                continue
            for chunk in (
                [segments]
                if n_chunks == 1
                else _split_into_chunks(segments, block_units)
            ):
                to_search, repeated = _deduplicate_segments(chunk, rule.first_stays)
                yield from (Fragment(*copy[:4], None) for copy in repeated)
                if (
                    n_chunks > 1
                    or to_search[1:]
                    or _may_have_internal_repeat(to_search[0].content, rule)
                ):
                    pending.append((sorted(to_search), n_chunks == 1))
                    pending_units += sum(segment.length for segment in to_search)
                if pending_units >= _SEARCH_BATCH_UNITS:
                    yield from _search_chunks(pending, rule)
                    pending, pending_units = [], 0
        yield from _search_chunks(pending, rule)

    salt_expr = "pmod(xxhash64(doc_id, text_hash, starts[0]), n_shares)"
    partitioned = routed.repartition(
        F.coalesce("block", F.xxhash64(*DOCUMENT_KEY)), F.expr(salt_expr)
    )
    return partitioned.sortWithinPartitions("block").mapInArrow(
        lambda b: _to_record_batches(search_partition(b), fragment_type),
        _FRAGMENT_SCHEMA,
    )


def _find_cross_chunk_repeats(pieces: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return the windows of unresolved pieces that duplicate a window from another chunk."""
    window = rule.window
    digest_type = arrow_type(_DIGEST_SCHEMA)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Fragment]:
        for piece in (
            Fragment(*row) for batch in batches for row in to_row_tuples(batch)
        ):
            units = rule.split(piece.content)
            for start in range(piece.length - window + 1):
                yield _part(
                    piece,
                    start,
                    start + window,
                    _digest(rule.join(units[start : start + window])),
                )

    windows = materialize(
        pieces.mapInArrow(
            lambda batches: _to_record_batches(hash_windows(batches), digest_type),
            _DIGEST_SCHEMA,
        )
    )
    duplicate_counts = _duplicate_digests(windows)
    candidates = apply_bloom_filter(windows, duplicate_counts, "digest")
    joined = join_salted(
        candidates,
        duplicate_counts,
        ["digest"],
        spread_by=[*DOCUMENT_KEY, "starts"],
        key_counts=duplicate_counts,
    )
    return joined.filter(rule.is_repeated_copy)
