"""Count WordPiece tokens in linear time without materializing them (LinMaxMatch; Song et al., 2021).

Greedy WordPiece tokenization takes the longest piece that is a prefix of the word, then repeatedly takes the longest
continuation piece. This implementation reads each character once using a vocabulary trie. On a mismatch, it adds the
precomputed count of completed pieces (the failure pops) and follows a failure link to the node for the remaining suffix.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from portalyard.llm.batches import arrow_type, map_texts, with_struct_fields

# A word is a single punctuation mark, symbol or Han character, or a run of any other non-whitespace characters.
WORD_PATTERN = regex.compile(r"[\p{P}\p{S}\p{Han}]|[^\p{P}\p{S}\p{Han}\s]+")

_WORD_START, _CONTINUATION = 0, 1
_MAX_CACHED_RUNS = 500_000
_MAX_CACHED_LENGTH = 64
_COUNTS_SCHEMA = "n_words bigint, n_tokens bigint, n_unknown bigint"


class WordPieceCounter:
    """A token-counting automaton built from a vocabulary's ``initial`` and ``continuation`` pieces."""

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]) -> None:
        self._moves: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in initial if piece
        }
        terminal_nodes |= {
            self._insert(_CONTINUATION, piece) for piece in continuation if piece
        }
        self._failure: list[int | None] = [None] * len(self._moves)
        self._popped = [0] * len(self._moves)
        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for character, node in self._moves[parent].items():
                link = (
                    (_CONTINUATION, 1)
                    if node in terminal_nodes
                    else self._link_after(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> WordPieceCounter:
        """Build a counter from a vocabulary whose continuation pieces start with ``prefix``."""
        pieces = list(pieces)
        initial = [piece for piece in pieces if not piece.startswith(prefix)]
        return cls(
            initial,
            [
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ],
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> WordPieceCounter:
        """Build a counter from a SentencePiece model. Executors do not need access to the file."""
        return cls(*load_sentencepiece_vocabulary(path))

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._moves[node]:
                self._moves[node][character] = len(self._moves)
                self._moves.append({})
            node = self._moves[node][character]
        return node

    def _link_after(self, parent: int, character: str) -> tuple[int | None, int]:
        """Compute the failure link and failure pop count for a non-terminal node."""
        fallback = self._failure[parent]
        n_popped = self._popped[parent]
        while fallback is not None and character not in self._moves[fallback]:
            fallback, n_popped = (
                self._failure[fallback],
                n_popped + self._popped[fallback],
            )
        return (
            (None, 0)
            if fallback is None
            else (self._moves[fallback][character], n_popped)
        )

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if greedy matching cannot tokenize it."""
        transitions = self._moves
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in transitions[node]:
                n_pieces = n_pieces + pop_counts[node]
                node = failure_links[node]
                if node is None:
                    return None
            node = transitions[node][character]
        while node != _CONTINUATION:
            n_pieces = n_pieces + pop_counts[node]
            node = failure_links[node]
            if node is None:
                return None
        return n_pieces

    def count_text(self, text: str) -> tuple[int, int, int]:
        """Return the word, token and unknown word counts. An unknown word counts as one token."""
        counts = [self.count(word) for word in WORD_PATTERN.findall(text)]
        return len(counts), sum(count or 1 for count in counts), counts.count(None)


def load_sentencepiece_vocabulary(path: str | Path) -> tuple[set[str], set[str]]:
    """Load the initial and continuation pieces of a SentencePiece model. Single characters are included in both sets."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    continuation = {piece for piece in pieces if not piece.startswith("▁")}
    initial = {piece[1:] for piece in pieces if piece.startswith("▁")} - {""}
    characters = {piece for piece in initial | continuation if len(piece) == 1}
    return initial | characters, continuation | characters


def with_token_counts(documents: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns, all 0 for null or blank text.

    Words are matched by :data:`WORD_PATTERN`, with no length limit or case folding. A word that cannot be tokenized
    with the vocabulary is unknown and counts as one token. Does not trigger a shuffle.
    """
    result_type = arrow_type(_COUNTS_SCHEMA)
    cache = {}

    def count_document(text: bytes) -> tuple[int, int, int]:
        if len(cache) > _MAX_CACHED_RUNS:
            cache.clear()
        n_words = n_tokens = n_unknown = 0
        for run, frequency in Counter(text.split()).items():
            counts = cache.get(run)
            if counts is None:
                counts = counter.count_text(run.decode())
                if len(run) <= _MAX_CACHED_LENGTH:
                    cache[run] = counts
            n_words += frequency * counts[0]
            n_tokens += frequency * counts[1]
            n_unknown += frequency * counts[2]
        return n_words, n_tokens, n_unknown

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                count_document(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            result_type,
        )

    return with_struct_fields(documents, map_texts(count_batch, _COUNTS_SCHEMA))
