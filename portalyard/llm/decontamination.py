"""Detection and removal of benchmark passages in a corpus.

Normalised test items are indexed in a generalised suffix automaton. Streaming a document's words through it gives, at
each word, the length of the longest item passage that ends there. A passage is a match if it reaches a minimum length
or covers enough of its item.

Items are indexed in size-bounded blocks, so a process holds only one block at a time. If there is a single block, its
index is shipped to the tasks that scan the corpus. Otherwise, one pass filters the corpus to candidate documents that
may match an item. A join on passage hashes routes each candidate to the blocks that contain those passages, and the
receiving tasks build the indexes for those blocks.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from portalyard.llm import hashing
from portalyard.llm.batches import (
    arrow_type,
    map_texts,
    to_record_batch,
    to_row_tuples,
    slice_batches,
    sanitize_text,
)
from portalyard.llm.findings import (
    DOCUMENT_KEY,
    Span,
    document_key,
    merge_spans,
    uncovered_segments,
    with_spans_applied,
)
from portalyard.llm.suffix_automaton import ROOT, SuffixAutomaton
from portalyard.llm.window_filter import WindowFilter, hash_windows_by_width
from portalyard.operators.joins import join_salted
from portalyard.operators.ordering import with_running_totals
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize, materialize_and_release

BLOCK_BYTES = 2 << 20

# A block with more routed text than this is salted: several tasks index it and each scans part of the text.
_ROUTED_BYTES = 16 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if in_word else ord(" ") for byte, in_word in enumerate(hashing.ALPHANUMERIC)
).lower()
_HITS_SCHEMA = "doc_id bigint, text_hash bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"


def normalised_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class MatchThresholds:
    """A passage matches if it has at least ``min_words`` words or covers ``min_coverage`` of its item's words."""

    min_words: int
    min_coverage: float

    def width(self, n_words: int) -> int:
        """Return the minimum match length for an item with ``n_words`` words."""
        return max(
            1, min(self.min_words, math.ceil(self.min_coverage * n_words - 1e-9))
        )


class ItemIndex:
    """Suffix automaton over test items, annotated with each item's *windows*: its n-grams of minimum match length."""

    def __init__(
        self, items: Iterable[tuple[str | None, bytes]], limits: MatchThresholds
    ) -> None:
        self._automaton, interned = SuffixAutomaton(), {}
        item_words = [
            (
                item_id,
                [interned.setdefault(word, word) for word in normalised_words(text)],
            )
            for item_id, text in items
        ]
        for _, words in item_words:
            self._automaton.add(words)

        # state -> width -> ids of the items that have the state's substring of that width as a window.
        self._windows: dict[int, dict[int, set[str | None]]] = defaultdict(dict)
        for item_id, words in item_words:
            width = limits.width(len(words))
            for state in self._window_states(words, width):
                self._windows[state].setdefault(width, set()).add(item_id)

        # For each state, the nearest state with windows on its suffix link path (itself included), or the root if none.
        link = self._automaton.link
        longest = self._automaton.longest
        self._nearest = [ROOT] * len(link)
        for state in sorted(range(1, len(link)), key=longest.__getitem__):
            self._nearest[state] = (
                state if state in self._windows else self._nearest[link[state]]
            )

    def _window_states(self, words: list[bytes], width: int) -> Iterator[int]:
        transitions = self._automaton.moves
        link = self._automaton.link
        longest = self._automaton.longest
        state = ROOT
        for end, word in enumerate(words, 1):
            state = transitions[state][word]
            while longest[link[state]] >= width:
                state = link[state]
            if end >= width:
                yield state

    def hits(self, text: bytes) -> tuple[list[Span], list[str]]:
        """Return the merged word spans of ``text`` that match a window, and the sorted ids of the matched items."""
        nearest = self._nearest
        link = self._automaton.link
        spans = []
        matched_windows = set()
        for end, (state, length) in enumerate(
            self._automaton.follow(normalised_words(text)), 1
        ):
            state = nearest[state]
            while state != ROOT:
                for width in self._windows[state]:
                    if width <= length:
                        spans.append((end - width, end))
                        matched_windows.add((state, width))
                state = nearest[link[state]]
        item_ids = {
            item_id
            for state, width in matched_windows
            for item_id in self._windows[state][width]
            if item_id is not None
        }
        return merge_spans(spans), sorted(item_ids)


def _assign_item_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate items and assign each a 0-based ``block``. A block exceeds ``block_bytes`` by less than its last item."""
    distinct_items = items.select(
        F.col("item_id").cast("string"), sanitize_text().cast("binary").alias("text")
    ).distinct()
    size_expr = "octet_length(text) + coalesce(octet_length(item_id), 0) + 1"
    with_offsets = with_running_totals(
        distinct_items, ["item_id", "text"], bytes_before=size_expr
    )
    return materialize(
        with_offsets.selectExpr(
            "item_id", "text", f"bytes_before div {block_bytes:d} AS block"
        )
    )


def _word_hashes(texts: pa.Array) -> hashing.RaggedArray:
    return hashing.words(
        pc.ascii_lower(texts.cast(pa.string())), hashing.ALPHANUMERIC
    ).hashes


def _item_windows(blocks: DataFrame, limits: MatchThresholds) -> DataFrame:
    """Return the window hashes of all items as ``(block, width, hashes)``, in arrays of bounded length."""
    ddl = "block bigint, width int, hashes array<bigint>"
    schema = pa.schema(arrow_type(ddl))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _word_hashes(batch["text"])
            widths = np.array(
                [limits.width(n_words) for n_words in np.diff(words.bounds).tolist()]
            )
            for width, item_indices, hashes in hash_windows_by_width(words, widths):
                block_ids, hashes = batch["block"].to_numpy()[
                    item_indices
                ], hashes.view(np.int64)
                rows = [
                    (block, width, np.unique(hashes[block_ids == block]))
                    for block in np.unique(block_ids).tolist()
                ]
                yield to_record_batch(rows, schema)

    return materialize(
        repartition_small_scan(blocks, "block").mapInArrow(hash_windows, ddl)
    )


def _build_window_filter(item_windows: DataFrame) -> WindowFilter:
    """Build a filter of all windows by tree-reducing per-partition filters on the executors."""
    n_windows = item_windows.selectExpr("coalesce(sum(size(hashes)), 0)").first()[0]

    def build_partial_filter(
        partition_id: int, rows: Iterator[Row]
    ) -> Iterator[tuple[int, WindowFilter]]:
        partial_filter = WindowFilter(n_windows)
        for row in rows:
            partial_filter.add_hashes(
                np.array(row.hashes, np.int64).view(np.uint64), {row.width}
            )
        yield partition_id, partial_filter

    partial_filters = item_windows.rdd.mapPartitionsWithIndex(build_partial_filter)
    while (n_partitions := partial_filters.getNumPartitions()) > 1:
        paired = partial_filters.map(lambda kv: (kv[0] // 2, kv[1]))
        partial_filters = paired.reduceByKey(
            WindowFilter.merge, (n_partitions + 1) // 2
        )
    return next(iter(partial_filters.values().collect()), WindowFilter(0))


def _route_candidates_to_blocks(
    candidates: DataFrame, item_windows: DataFrame, window_filter: WindowFilter
) -> DataFrame:
    """Return each candidate's document key and ``size``, once per ``block`` with which it shares a window hash."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            keys = batch.select(DOCUMENT_KEY).append_column(
                "size", pc.binary_length(batch["text"]).cast(pa.int64())
            )
            for text_indices, hashes in window_filter.candidates(
                _word_hashes(batch["text"])
            ):
                yield keys.take(text_indices).append_column(
                    "hash", pa.array(hashes.view(np.int64))
                )

    doc_hashes = candidates.mapInArrow(
        hash_windows, "doc_id bigint, text_hash bigint, size bigint, hash bigint"
    ).distinct()
    block_hashes = item_windows.selectExpr(
        "block", "explode(hashes) AS hash"
    ).distinct()
    matches = join_salted(
        materialize_and_release(doc_hashes),
        block_hashes,
        ["hash"],
        spread_by=DOCUMENT_KEY,
    )
    return materialize_and_release(matches.drop("hash").distinct())


def _find_hits(
    batches: Iterable[pa.RecordBatch], index: ItemIndex, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = [
            (doc_id, text_hash, *index.hits(text))
            for doc_id, text_hash, text in to_row_tuples(batch)
        ]
        yield to_record_batch([row for row in rows if row[2]], schema)


def _scan(texts: DataFrame, index: ItemIndex) -> DataFrame:
    schema = pa.schema(arrow_type(_HITS_SCHEMA))
    binary_texts = texts.withColumn("text", F.col("text").cast("binary"))
    return materialize(
        binary_texts.mapInArrow(
            lambda batches: _find_hits(batches, index, schema), _HITS_SCHEMA
        )
    )


def _scan_shares(
    texts: DataFrame, items: DataFrame, limits: MatchThresholds
) -> DataFrame:
    """Cogroup ``texts`` and ``items`` by ``(block, share)``, then index each group's items and scan its texts."""
    schema = pa.schema(arrow_type(_HITS_SCHEMA))

    def scan_group(group_texts: pa.Table, group_items: pa.Table) -> pa.Table:
        index = ItemIndex(
            to_row_tuples(group_items.select(["item_id", "text"])), limits
        )
        batches = group_texts.select([*DOCUMENT_KEY, "text"]).to_batches()
        return pa.Table.from_batches(_find_hits(batches, index, schema), schema)

    return (
        texts.groupBy("block", "share")
        .cogroup(items.groupBy("item_block", "item_share"))
        .applyInArrow(scan_group, _HITS_SCHEMA)
    )


def _scan_by_block(
    texts: DataFrame, blocks: DataFrame, limits: MatchThresholds
) -> DataFrame:
    """Find matches across multiple blocks, reading the corpus once and shuffling only the texts that may match."""
    item_windows = _item_windows(blocks, limits)
    window_filter = _build_window_filter(item_windows)
    may_hit = map_texts(
        lambda batch: pa.array(window_filter.may_hit(_word_hashes(batch))), "boolean"
    )
    candidates = materialize(
        texts.filter(may_hit).withColumn("text", F.col("text").cast("binary"))
    )
    routes = _route_candidates_to_blocks(candidates, item_windows, window_filter)
    salt_counts = materialize(
        routes.groupBy("block").agg(
            F.ceil(F.sum("size") / _ROUTED_BYTES).alias("n_shares")
        )
    )
    salted_routes = join_salted(
        routes, salt_counts, ["block"], spread_by=DOCUMENT_KEY
    ).selectExpr(
        *DOCUMENT_KEY, "block", "pmod(xxhash64(text_hash, doc_id), n_shares) AS share"
    )
    block_salts = salt_counts.selectExpr(
        "block AS item_block", "explode(sequence(0, n_shares - 1)) AS item_share"
    )
    items = blocks.withColumnRenamed("block", "item_block").join(
        block_salts, "item_block"
    )
    return _scan_shares(candidates.join(salted_routes, DOCUMENT_KEY), items, limits)


def _remove_passages(text: bytes, runs: list[Span]) -> tuple[int, int, bytes]:
    if not runs:
        return len(normalised_words(text)), 0, text
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    clean_segments = uncovered_segments(
        text,
        [(word_offsets[start][0], word_offsets[end - 1][1]) for start, end in runs],
    )
    return (
        len(word_offsets),
        sum(end - start for start, end in runs),
        b"".join(clean_segments),
    )


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find and remove passages that match test ``items``, which have ``item_id`` and ``text`` columns.

    A passage matches if it has at least ``min_words`` words or covers ``min_coverage`` of its item's words, so by
    default a short item only matches in full. Matching ignores A-Z case and ASCII punctuation. Items with no words
    never match, items that share an id are reported as one, and items with a null id match but are not listed.

    Adds ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (sorted strings), ``removed_spans`` (maximal runs of
    matched words, 0-based and end-exclusive) and ``clean_text`` (the text with only those spans removed).
    """
    texts = repartition_small_scan(
        documents.select(*document_key(), sanitize_text().alias("text"))
    )
    blocks = _assign_item_blocks(items, block_bytes)
    limits = MatchThresholds(min_words, min_coverage)
    if blocks.filter("block > 0").isEmpty():
        hits = _scan(
            texts,
            ItemIndex(
                ((row.item_id, bytes(row.text)) for row in blocks.collect()), limits
            ),
        )
    else:
        hits = _scan_by_block(texts, blocks, limits)
    aggregations = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
    )
    findings = hits.groupBy(*DOCUMENT_KEY).agg(*aggregations)
    cleaned = with_spans_applied(
        documents,
        findings,
        _remove_passages,
        "n_words bigint, n_hit bigint, clean_text string",
    )
    item_ids = F.expr("sort_array(array_distinct(coalesce(item_ids, array())))")
    return cleaned.withColumns(
        {"item_ids": item_ids, "contaminated": F.col("n_hit") > 0}
    )
