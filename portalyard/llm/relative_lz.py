"""Cross-document passage deduplication using relative Lempel-Ziv (RLZ) parsing.

The corpus is partitioned into blocks that co-locate identical windows (see :mod:`portalyard.llm.segments`). Within each
block, text from earlier documents is indexed as the reference, and the next document is greedily factorized against it
(Kuruppu, Puglisi and Zobel, 2010). Each document is thus compared with every reference block it may share a window with.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from portalyard.llm.findings import Span, uncovered_segments, with_spans_applied
from portalyard.llm.hashing import words
from portalyard.llm.segments import (
    BLOCK_UNITS,
    SegmentMatches,
    RepeatRule,
    Fragment,
    find_repeated_spans,
)
from portalyard.llm.suffix_automaton import SuffixAutomaton


def find_duplicate_spans(
    reference: SuffixAutomaton, tokens: Sequence[bytes], window: int
) -> Iterator[Span]:
    """Yield spans that exactly cover the runs of ``window`` tokens that also occur in ``reference``.

    Each greedy factor of at least ``window`` tokens yields a span. A greedy parse can split a window across factors, so
    matching continues past the end of each factor, falling back to shorter suffixes, while the match starts inside it.
    """
    start = 0
    while start + window <= len(tokens):
        state, end = reference.longest_prefix(tokens, start)
        if end == start:
            start += 1
            continue
        if end - start >= window:
            yield start, end
        remaining_tokens = (tokens[position] for position in range(end, len(tokens)))
        for match_end, (_, length) in enumerate(
            reference.follow(remaining_tokens, state, end - start), end + 1
        ):
            if match_end - length >= end:
                break
            if length >= window:
                yield match_end - length, match_end
        start = end


def _parse_blocks(
    blocks: list[list[Fragment]], window: int
) -> Iterator[SegmentMatches]:
    for block in blocks:
        reference = SuffixAutomaton()
        pending_segments = []
        for _, segments in groupby(block, itemgetter(0)):
            while pending_segments:
                reference.add(pending_segments.pop())
            for segment in segments:
                pending_segments.append(segment.content.split())
                spans = list(
                    find_duplicate_spans(reference, pending_segments[-1], window)
                )
                yield SegmentMatches(segment, repeated=spans, redundant=spans)


def _remove_word_spans(text: bytes, runs: list[Span]) -> tuple[int, int, bytes]:
    tokens = text.split()
    kept_text = b" ".join(chain.from_iterable(uncovered_segments(tokens, runs)))
    return len(tokens), sum(end - start for start, end in runs), kept_text


def remove_earlier_passages(
    documents: DataFrame, window: int = 50, block_words: int = BLOCK_UNITS
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, so the first document containing a passage keeps it, and passages repeated only within one document are
    kept. Rows with the same id are not deduplicated against each other, and null ids sort last. A non-numeric id fails
    the job.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces) and ``removed_spans``
    (maximal runs, as zero-based word offsets with exclusive ends).
    """
    rule = RepeatRule(
        window,
        lambda texts: words(texts).hashes,
        bytes.split,
        b" ".join,
        first_stays=True,
        search=_parse_blocks,
    )
    spans = find_repeated_spans(documents, rule, block_words)
    return with_spans_applied(
        documents,
        spans,
        _remove_word_spans,
        "n_words bigint, n_removed bigint, kept_text string",
    )
