"""Byte-level byte pair encoding (BPE) and decoding, using a bucket queue of merge ranks to avoid rescanning.

Each pre-token is a linked list of tokens, initially one per byte. Each merge rank has a bucket of the positions where
its pair occurs, and a hierarchical bitmap finds the lowest non-empty bucket. Merges leave stale positions in other
buckets, which are skipped when popped. The cost is therefore linear in pre-token length, even for very long ones. All
distinct pre-tokens in a batch share one queue, so a whole bucket is merged in a few vectorised operations.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalyard.llm.batches import slice_by_bytes, sanitize_text, with_struct_fields
from portalyard.llm.hashing import (
    RaggedArray,
    counts_to_offsets,
    run_starts,
    utf8_bytes,
)
from portalyard.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer

_NONE = -1
_ENCODE_BATCH_BYTES = 8 << 20
_DECODE_BATCH_ROWS = 256


class RankQueue:
    """Bucket queue of positions keyed by rank. Each bitmap level has one bit per word below it, set if non-zero."""

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels = [[0] * -(-n_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping negative ranks."""
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                index = rank
                for level in self._levels:
                    index, bit = divmod(index, 64)
                    level[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and its distinct positions in ascending order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        positions = np.sort(np.concatenate(self._buckets.pop(rank)))
        return rank, positions[run_starts(positions)]


def _drop_overlapping_pairs(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each chain of overlapping pairs, as in ``aaaa``, starting with the first.

    ``left`` holds the pairs' start positions in ascending order.
    """
    index = np.arange(len(left))
    overlaps_previous = np.append(False, next_pos[left[:-1]] == left[1:])[: len(left)]
    return left[
        (index - np.maximum.accumulate(np.where(overlaps_previous, 0, index))) % 2 == 0
    ]


class BytePairCodec:
    """BPE encoder and decoder whose token ids are merge ranks. There are no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._splitter = PreTokenizer(pattern)
        self.n_ranks = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.n_ranks)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merged_ids = zip(*merges, (2**63 - 1, _NONE))
        self._pairs = np.array(pair_keys, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a rank file with a Base64 token and its rank on each line. Only the driver needs access to the file."""
        lines = (
            line.partition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NONE`` if the pair does not merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._merged[indices], _NONE)

    def _merge(self, pre_tokens: RaggedArray) -> RaggedArray:
        """Repeatedly merge the lowest-ranked pair in each pre-token, leftmost first, until no merges remain."""
        # Append a sentinel, addressed as position -1, to act as the neighbour at both ends of each pre-token.
        tokens = np.append(self._byte_ids[pre_tokens.values], np.int32(_NONE))
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        prev_pos[pre_tokens.bounds], next_pos[pre_tokens.bounds - 1] = _NONE, _NONE
        pair_ranks = self._pair_ranks(tokens, tokens[next_pos])
        queue = RankQueue(self.n_ranks)
        queue.push(pair_ranks, positions)
        while queue:
            rank, left = queue.pop()
            left = _drop_overlapping_pairs(left[pair_ranks[left] == rank], next_pos)
            if not len(left):
                continue
            if self._is_overtaken(
                rank, tokens[prev_pos[left]], tokens[next_pos[next_pos[left]]]
            ):
                first_in_pre_token = run_starts(
                    pre_tokens.bounds.searchsorted(left, side="right")
                )
                queue.push(
                    pair_ranks[left[~first_in_pre_token]], left[~first_in_pre_token]
                )
                left = left[first_in_pre_token]
            right = next_pos[left]
            tokens[left], tokens[right], pair_ranks[right] = rank, _NONE, _NONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([prev_pos[left], left])
            pair_ranks[changed] = self._pair_ranks(
                tokens[changed], tokens[next_pos[changed]]
            )
            queue.push(pair_ranks[changed], changed)
        remaining = np.flatnonzero(tokens != _NONE)
        return RaggedArray(tokens[remaining], remaining.searchsorted(pre_tokens.bounds))

    def _is_overtaken(
        self, rank: int, preceding: np.ndarray, following: np.ndarray
    ) -> bool:
        """Return whether a merge at ``rank`` could create a lower-ranked pair.

        Such a pair must be merged before the next pair of this rank in the same pre-token.
        """
        merged = np.full(len(preceding), rank, np.int32)
        left = np.concatenate([preceding, merged, merged[:1]])
        right = np.concatenate([merged, following, merged[:1]])
        new_ranks = self._pair_ranks(left, right)
        return bool(((new_ranks != _NONE) & (new_ranks < rank)).any())

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, skipping merges for those already in the vocabulary."""
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        merged = self._merge(utf8_bytes(pre_tokens.filter(~in_vocab)))
        counts = np.ones(len(pre_tokens), np.int64)
        counts[~in_vocab] = np.diff(merged.bounds)
        vocab_mask = np.repeat(in_vocab, counts)
        ids = np.empty(len(vocab_mask), np.int32)
        ids[vocab_mask], ids[~vocab_mask] = (
            vocab_ids.drop_null().to_numpy(),
            merged.values,
        )
        return pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(counts), pa.int32()), ids
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of each text, in consecutive ``list<int32>`` arrays."""
        slice_offsets, pre_tokens = [], []
        for row_slice in slice_by_bytes(texts):
            split_texts = self._splitter.split(texts[row_slice])
            slice_offsets.append(split_texts.offsets.to_numpy())
            pre_tokens.append(split_texts.values)
        dict_encoded = (
            pa.chunked_array(pre_tokens, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids_by_pre_token = self._encode_pieces(dict_encoded.dictionary)
        start = 0
        for offsets in slice_offsets:
            ids = ids_by_pre_token.take(
                dict_encoded.indices[start : start + offsets[-1]]
            )
            yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
            start += offsets[-1]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null lists and lists with an out-of-vocabulary id decode to null."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.n_ranks)),
            flat_ids,
            None,
        )
        offsets = pa.array(
            counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )


def _encode_batches(
    batches: Iterator[pa.Array], codec: BytePairCodec
) -> Iterator[pa.Array]:
    for texts in batches:
        for row_slice in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            yield from codec.encode(texts[row_slice])


def encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode a text column as token ids of type ``array<int>``. Null or empty text produces an empty array."""

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, codec)

    return F.arrow_udf(encode_texts, "array<int>")(sanitize_text(text))


def decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token ids to bytes, which may not be valid UTF-8. Null or unknown ids produce null."""

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
                yield codec.decode(id_lists[start : start + _DECODE_BATCH_ROWS])

    return F.arrow_udf(decode_ids, "binary")(ids)


def with_token_ids(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add each text's ``token_ids`` and token count ``n_tokens``, without a shuffle."""
    encoded = with_struct_fields(
        documents, F.struct(encode("text", codec).alias("token_ids"))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def with_round_trip(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the columns of :func:`with_token_ids` plus the ids' ``decoded_bytes``, which are empty for null text.

    Uses one Python worker per task, whereas chaining :func:`encode` and :func:`decode` uses two.
    """

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, codec):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded_bytes"]
            )

    fields = F.arrow_udf(
        encode_and_decode, "token_ids array<int>, decoded_bytes binary"
    )(sanitize_text())
    return with_struct_fields(documents, fields).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )
