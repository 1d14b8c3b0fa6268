"""Small synthetic corpora for tests."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "A b",
    "a b\x1fc\x0bd",
    "é É ß İ 中文 😀",
    "x\0y",
    "w " * 300,
    "z" * 3000,
]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def random_words(rng, n_words, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def edited(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return words


def make_overlapping_documents(seed, n_documents=120):
    """Generate copied, edited and spliced documents, plus edge-case texts, duplicate rows and null or duplicate ids."""
    rng = random.Random(seed)
    common_passage = random_words(rng, 14)
    word_lists = [random_words(rng, 60), random_words(rng, 80, vocabulary=2)]
    while len(word_lists) < n_documents:
        source = rng.choice(word_lists)
        other = rng.choice(word_lists)
        start = rng.randrange(len(source))
        variants = [
            source,
            edited(rng, source, rng.randint(1, 3)),
            edited(rng, source, 1),
            source[start : start + 40] + other[:30],
            random_words(rng, 20) + common_passage + random_words(rng, 20),
            random_words(rng, rng.randint(1, 70), vocabulary=rng.choice([3, 5000])),
        ]
        word_lists.append(rng.choice(variants))
    texts = [
        rng.choice([" ", " ", " ", "\n", "  "]).join(words) for words in word_lists
    ] + 2 * EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        *rows[:4],
        (None, rows[5][1]),
        (None, "only null ids have this"),
        (rows[6][0], rows[7][1] + " more"),
    ]
