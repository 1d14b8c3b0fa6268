"""Tests for byte pair encoding (BPE) and WordPiece token counts."""

import base64
import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from portalyard.llm import bpe, queries
from portalyard.llm.token_counts import (
    WORD_PATTERN,
    WordPieceCounter,
    load_sentencepiece_vocabulary,
    with_token_counts,
)
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_texts(codec, texts):
    return [
        ids
        for batch in codec.encode(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ]


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        queries.tokenizer_file(queries.BYTE_RANKS_FILE).read_bytes().splitlines(),
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def test_rank_queue_pops_buckets_in_rank_order():
    queue = bpe.RankQueue(300_000)
    queue.push(np.array([299_999, 64, -1, 4096, 64, 0]), np.array([1, 9, 3, 4, 5, 6]))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, positions.tolist()))
    assert popped == [(0, [6]), (64, [5, 9]), (4096, [4]), (299_999, [1])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab ", max_size=40), max_size=4),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(str.encode, tokens)]
        )
    }
    assert encode_texts(bpe.BytePairCodec(ranks), texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_encodes_very_long_pre_tokens_and_special_characters(codec, expected_ids):
    rng = random.Random(0)
    texts = ["a" * 50_001, "".join(rng.choices("ethans", k=50_000)), " " * 5000 + "x"]
    texts.append("<|endoftext|> it's  we'LL\r\n\n")
    texts += [
        f"a{char}{char} 1{char} "
        for char in map(chr, [*range(0x500), *range(0x2000, 0x2070), 0x3000, 0xFEFF])
    ]
    assert encode_texts(codec, texts) == list(map(expected_ids, texts))


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(codec, expected_ids):
    characters = map(chr, [*range(0x500, 0xD00), *range(0xE000, 0x40000, 37)])
    texts = [
        "".join(f"{char}'s {char}1 " for char in batch)
        for batch in batched(characters, 500)
    ]
    assert encode_texts(codec, texts) == list(map(expected_ids, texts))


def test_edge_case_texts_round_trip(spark, codec, expected_ids):
    df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    expected = [
        (i, expected_ids(text or ""), (text or "").encode())
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows(
        bpe.with_token_ids(df, codec).select(
            "doc_id", "token_ids", bpe.decode("token_ids", codec)
        ),
        expected,
    )
    assert_rows(
        bpe.with_round_trip(df, codec).select("doc_id", "token_ids", "decoded_bytes"),
        expected,
    )
    assert bpe.with_round_trip(documents(spark, []), codec).collect() == []


def test_unknown_ids_decode_to_null(spark, codec):
    ids_df = spark.createDataFrame(
        enumerate([None, [], [64], [64, None], [-1], [10**6]]), "n int, ids array<int>"
    )
    assert_rows(
        ids_df.select("n", bpe.decode("ids", codec)),
        enumerate([None, b"", b"a", None, None, None]),
    )


def test_round_trip_report_matches_tiktoken(spark, corpus, expected_ids):
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            brute_force.sha256(" ".join(map(str, ids))),
            brute_force.sha256(text),
        )
        for doc_id, text in corpus.documents
    ]
    assert_rows(queries.byte_pair_round_trip(spark, corpus.folder), expected)


VOCABULARY_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)


@settings(deadline=None, max_examples=500)
@given(
    VOCABULARY_STRATEGY, VOCABULARY_STRATEGY, st.text("abc", min_size=1, max_size=14)
)
def test_word_piece_counter_matches_greedy_tokenization(initial, continuing, word):
    for letters in (set(), set("abc")):
        pieces = brute_force.word_pieces(word, initial | letters, continuing | letters)
        assert WordPieceCounter(initial | letters, continuing | letters).count(
            word
        ) == (pieces and len(pieces))


def test_token_counts_handle_null_unknown_and_very_long_words(spark):
    counter = WordPieceCounter.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "##a", ","]
    )
    rows = list(enumerate([None, " ", "abcdz, abcz", "a" * 200_000]))
    counts_df = with_token_counts(documents(spark, rows), counter).drop("text")
    assert_rows(
        counts_df, [(0, 0, 0, 0), (1, 0, 0, 0), (2, 3, 6, 1), (3, 1, 200_000, 0)]
    )


def test_word_piece_report_matches_brute_force(spark, small_corpus):
    vocabulary = load_sentencepiece_vocabulary(
        queries.tokenizer_file(queries.WORD_PIECES_FILE)
    )
    expected = []
    for doc_id, text in small_corpus.documents:
        words = [
            brute_force.word_pieces(word, *vocabulary)
            for word in WORD_PATTERN.findall(text)
        ]
        expected.append(
            (
                doc_id,
                len(words),
                sum(len(pieces or "?") for pieces in words),
                words.count(None),
            )
        )
    assert_rows(queries.word_piece_counts(spark, small_corpus.folder), expected)
