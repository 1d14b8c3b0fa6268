"""Pure-Python reference implementations of the corpus operators. Documents are ``(doc_id, text)`` tuples."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
NORMALIZED_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def rank(doc_id):
    return float("inf") if doc_id is None else doc_id


def sliding_windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def coverage_mask(length, spans):
    mask = bytearray(length)
    for start, width in spans:
        mask[start : start + width] = b"\1" * width
    return mask


def find_duplicate_passages(documents, width):
    tokenized = [
        (doc_id, tuple(WHITESPACE_TOKEN_PATTERN.findall(text or "")))
        for doc_id, text in documents
    ]
    first_rank = {}
    for doc_id, words in sorted(tokenized, key=lambda document: rank(document[0])):
        for window in sliding_windows(words, width):
            first_rank.setdefault(window, rank(doc_id))
    for doc_id, words in tokenized:
        duplicate_spans = (
            (pos, width)
            for pos, window in enumerate(sliding_windows(words, width))
            if first_rank[window] < rank(doc_id)
        )
        mask = coverage_mask(len(words), duplicate_spans)
        yield doc_id, len(words), sum(mask), " ".join(
            word for word, covered in zip(words, mask) if not covered
        )


def find_repeated_bytes(documents, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        window for _, data in encoded for window in sliding_windows(data, width)
    )
    for doc_id, data in encoded:
        mask = coverage_mask(
            len(data),
            (
                (pos, width)
                for pos, window in enumerate(sliding_windows(data, width))
                if counts[window] > 1
            ),
        )
        deduplicated = bytes(byte for byte, covered in zip(data, mask) if not covered)
        yield doc_id, len(data), sum(mask), sum(
            covered for covered, _ in groupby(mask)
        ), deduplicated


def shingles(text, width):
    words = tuple(WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text)))
    return (
        frozenset(sliding_windows(words, min(width, len(words))))
        if words
        else frozenset()
    )


def find_similar_pairs(shingle_sets, threshold_percent):
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    intersection_sizes = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in intersection_sizes.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in intersection_sizes.items()
        if 100 * n >= threshold_percent * union_sizes[pair]
    }


def jaccard_groups(documents, width, threshold_percent):
    shingle_sets = [shingles(text, width) for _, text in documents]
    groups = [{i} for i in range(len(shingle_sets))]
    for a, b in find_similar_pairs(shingle_sets, threshold_percent):
        if groups[a] is not groups[b]:
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    for (doc_id, _), shingle_set, group in zip(documents, shingle_sets, groups):
        yield doc_id, len(shingle_set), min(
            (documents[i][0] for i in group), key=rank
        ), len(group)


def benchmark_overlap(documents, items, width_fn=lambda n_words: min(10, n_words)):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tuple(NORMALIZED_WORD_PATTERN.findall(ascii_lower(text)))
        for window in sliding_windows(words, width_fn(len(words))) if words else []:
            item_ids_by_window[window].add(item_id)
    widths = set(map(len, item_ids_by_window))
    for doc_id, text in documents:
        words = tuple(NORMALIZED_WORD_PATTERN.findall(ascii_lower(text)))
        matches = [
            (pos, ngram)
            for width in widths
            for pos, ngram in enumerate(sliding_windows(words, width))
            if ngram in item_ids_by_window
        ]
        n_hit = sum(
            coverage_mask(len(words), ((pos, len(ngram)) for pos, ngram in matches))
        )
        matched_item_ids = {
            str(item)
            for _, ngram in matches
            for item in item_ids_by_window[ngram]
            if item is not None
        }
        yield doc_id, len(words), n_hit, sorted(matched_item_ids)


def word_pieces(word, initial_vocab, continuation_vocab):
    pieces = []
    while word:
        vocab = continuation_vocab if pieces else initial_vocab
        piece = next(
            (
                word[:end]
                for end in range(min(len(word), 50), 0, -1)
                if word[:end] in vocab
            ),
            None,
        )
        if piece is None:
            return None
        pieces.append(piece)
        word = word[len(piece) :]
    return pieces


def standard_personal_data(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def fill_in_middle(documents, unit_pattern=r"[A-Za-z]+|[^A-Za-z]"):
    for doc_id, text in documents:
        text, digest = text or "", sha256(f"1:{'' if doc_id is None else doc_id}")
        draws, units = [
            int(digest[pos : pos + 8], 16) for pos in range(0, 32, 8)
        ], re.findall(unit_pattern, text)
        start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
        prefix, middle, suffix = map(
            "".join, (units[:start], units[start:end], units[end:])
        )
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            yield doc_id, len(units), "plain", None, None, text, text
        elif draws[3] % 100 < 20:
            yield doc_id, len(units), "spm", len(prefix), len(
                middle
            ), f"<S>{suffix}<P>{prefix}<M>{middle}", text
        else:
            yield doc_id, len(units), "psm", len(prefix), len(
                middle
            ), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def nearest_neighbours(rows, queries, k):
    for query_id, query in queries:
        distances = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(distances[:k], 1)
        )


def collocations(texts_with_languages, min_count, nested_percent=100, top=2000):
    counts_by_lang = defaultdict(Counter)
    for text, lang in texts_with_languages:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                ngram for n in range(1, 6) for ngram in sliding_windows(words, n)
            )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subphrase_pairs = (
            (subphrase, phrase)
            for phrase in candidates
            for n in range(2, len(phrase))
            for subphrase in sliding_windows(phrase, n)
        )
        nested = {
            subphrase
            for subphrase, phrase in subphrase_pairs
            if 100 * counts[phrase] >= nested_percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates - nested:
            splits = (
                (pos, counts[phrase[:pos]], counts[phrase[pos:]])
                for pos in range(1, len(phrase))
            )
            score, _, *split_counts = min(
                (1000 * counts[phrase] * total_words // (a * b), pos, a, b)
                for pos, a, b in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], *split_counts, total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top], 1))
