"""Frequent phrase mining over occurrence tables (SETM; Houtsma and Swami, 1995), and collocation scoring.

The occurrence table for length ``k`` has one row per start position of a frequent ``k``-word phrase. It is bucketed so
that a text's segments are co-located, and sorted by segment (the ``piece`` column) and position. Each iteration extends
the phrases by one word:

1. A sort-merge join on segment and adjacent position pairs occurrences that overlap in all but one word. Both sides
   read the same sorted buckets, so the join needs no shuffle or sort.
2. The pairs are grouped and counted. Only partial aggregates are shuffled, so skew is not a problem however much of the
   corpus one phrase makes up.
3. A join to the frequent groups filters the occurrences, which are written as the next table.

Phrases get an id once they are found to be frequent, so an occurrence is a few integers and hash collisions cannot
affect the counts.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.sql import literal, literals
from portalyard.llm.batches import sanitize_text
from portalyard.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_salted,
    apply_bloom_filter,
)
from portalyard.operators.ordering import number_rows
from portalyard.session import held_settings
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize, new_scratch_folder

UNKNOWN_LANGUAGE = "und"

# These limits on group count and key size cap the broadcast at 64 MB.
BROADCAST_GROUPS = 400_000
_BROADCAST_KEY_BYTES = 48

_SEGMENT_DELIMITERS = literal(r"[.,;:!?\x0A-\x0D]")
_LOWERCASE_ARGS = literals([string.ascii_uppercase, string.ascii_lowercase])
_POSITION_KEY = ["run", "piece", "position"]
_SPELLING_KEY = ["lang", "spelling"]
_HEAD_TAIL_KEY = ["head", "tail"]

# The first two settings stop Spark from reshuffling and re-sorting the buckets.
_SPARK_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def frequent_phrases(
    documents: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Return the words and phrases of up to ``max_words`` words that occur at least ``min_count`` times in a ``lang``.

    Texts are split into segments at line breaks and ``.,;:!?``, and segments into words at spaces and tabs. A-Z is
    lower-cased. Phrases never span segments. Overlapping occurrences and those in duplicate rows are all counted. Null
    text has no words, and a null language becomes :data:`UNKNOWN_LANGUAGE`. Ids and other columns do not affect the
    result, and empty input produces empty output.

    The output columns are ``lang``, ``words`` and ``count``; ``head_counts`` and ``tail_counts``, the counts of the
    phrase's prefixes and suffixes by increasing length; ``longer_count``, the highest count among its frequent one-word
    extensions, or 0; and ``n_words``, the total word count for the language.
    """
    spark = documents.sparkSession
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        F.hash("doc_id", "text").alias("run"),
        language.alias("lang"),
        sanitize_text().alias("text"),
    )
    n_buckets = _n_buckets(texts)
    with held_settings(spark, _SPARK_CONF), ExitStack() as stack:
        word_counts = (
            _words(repartition_small_scan(texts).selectExpr("*", "0 AS number"))
            .groupBy(*_SPELLING_KEY)
            .count()
        )
        spellings = materialize(word_counts).selectExpr(
            "*", f"array(translate(spelling, {_LOWERCASE_ARGS})) AS words"
        )
        levels = [
            _filter_frequent(
                spellings.groupBy("lang", "words").agg(F.sum("count").alias("count")),
                min_count,
            )
        ]
        groups = materialize(
            spellings.join(levels[0].drop("count"), ["lang", "words"]).drop("words")
        )

        # The run column is a hash, so a row number is needed to distinguish texts that collide.
        row_number_expr = (
            "row_number() OVER (PARTITION BY run ORDER BY lang, text) AS number"
        )
        candidates, key = (
            _words(
                texts.repartition(n_buckets, "run").selectExpr("*", row_number_expr)
            ),
            _SPELLING_KEY,
        )
        while len(levels) < max_words and not groups.isEmpty():
            occurrences = stack.enter_context(
                _persist_bucketed(
                    _join_frequent_groups(candidates, groups, key, n_buckets), n_buckets
                )
            )
            candidates, key = _extended(occurrences), _HEAD_TAIL_KEY
            levels.append(
                groups := _filter_frequent(candidates.groupBy(*key).count(), min_count)
            )
    totals = materialize(spellings.groupBy("lang").agg(F.sum("count").alias("n_words")))
    return join_lookup(
        _resolve_phrase_words(levels), totals, ["lang"], spread_by=["words"]
    )


def find_collocations(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return ``(lang, rank, phrase, count, left_count, right_count, n_words, score)`` for each language's ``top`` phrases.

    Candidates are the :func:`frequent_phrases` of two or more words, excluding those where a longer phrase accounts for
    at least ``nested_percent`` percent of the occurrences. Each split of a phrase into a left and a right part scores
    ``1000 * count * n_words // (left_count * right_count)``, i.e. 1000 times the ratio of observed to expected
    co-occurrences (lift). A phrase is scored by its lowest-scoring split, taking the first on ties. Rank ties are
    broken by descending count, then by ascending phrase.
    """
    phrases = frequent_phrases(documents, min_count, max_words)
    non_nested = phrases.filter(
        f"size(words) > 1 AND 100 * longer_count < {nested_percent:d} * count"
    )
    left = "head_counts[cut - 1]"
    right = "tail_counts[size(words) - cut - 1]"
    score_expr = f"CAST(count AS DECIMAL(38)) * n_words * 1000 DIV (CAST({left} AS DECIMAL(38)) * {right})"
    split_expr = f"struct({score_expr} AS score, cut, {left} AS left_count, {right} AS right_count)"
    min_split_expr = (
        f"array_min(transform(sequence(1, size(words) - 1), cut -> {split_expr}))"
    )
    phrase_expr = "array_join(words, ' ') AS phrase"
    scored = non_nested.selectExpr(
        "lang", phrase_expr, "count", "n_words", f"{min_split_expr} AS cut"
    )

    with_sort_key = scored.selectExpr(
        "*", "struct(-cut.score, -count, phrase) AS place"
    )
    return (
        number_rows(with_sort_key, ["place"], ["lang"])
        .filter(f"i < {top:d}")
        .selectExpr(
            "lang",
            "i + 1 AS rank",
            "phrase",
            "count",
            "cut.left_count",
            "cut.right_count",
            "n_words",
            "cut.score",
        )
    )


def _n_buckets(texts: DataFrame) -> int:
    """Return the larger of the input and shuffle partition counts, capped at Spark's bucket limit."""
    conf = texts.sparkSession.conf
    n_partitions = max(
        texts.rdd.getNumPartitions(), int(conf.get("spark.sql.shuffle.partitions"))
    )
    return min(n_partitions, int(conf.get("spark.sql.sources.bucketing.maxBuckets")))


def _words(texts: DataFrame) -> DataFrame:
    """Return ``(run, piece, position, lang, spelling)`` for each word, preserving case. Requires a ``number`` column."""
    segments = texts.selectExpr(
        "*",
        f"posexplode(split(replace(text, '\\t', ' '), {_SEGMENT_DELIMITERS})) AS (place, content)",
    )
    with_ids = segments.selectExpr(
        "run",
        "lang",
        "shiftleft(bigint(number), 32) + place AS piece",
        "content AS text",
    )
    words_expr = (
        "posexplode_outer(array_remove(split(text, ' '), '')) AS (position, spelling)"
    )
    return (
        with_ids.selectExpr("*", words_expr)
        .filter("position IS NOT NULL")
        .select(*_POSITION_KEY, *_SPELLING_KEY)
    )


def _filter_frequent(groups: DataFrame, min_count: int) -> DataFrame:
    """Keep the groups with at least ``min_count`` occurrences and assign each a unique ``phrase`` id."""
    return materialize(
        groups.filter(f"count >= {min_count:d}").withColumn(
            "phrase", F.monotonically_increasing_id()
        )
    )


def _join_frequent_groups(
    candidates: DataFrame, groups: DataFrame, key: list[str], n_buckets: int
) -> DataFrame:
    """Return the candidate occurrences that belong to a frequent group, with their ``phrase`` id.

    If there are too many groups to broadcast, only the most frequent are broadcast. These cover most occurrences, which
    therefore stay in their buckets. The rest are shuffled for the join and back into their buckets, after a Bloom
    filter has dropped most of those with no matching group.
    """
    phrase_ids = groups.select(*key, "phrase")
    if fits_broadcast(phrase_ids):
        return candidates.join(F.broadcast(phrase_ids), key).select(
            *_POSITION_KEY, "phrase"
        )
    short_key_groups = groups.filter(
        F.octet_length(F.concat_ws("", *key)) <= _BROADCAST_KEY_BYTES
    )
    hot_groups = F.broadcast(
        materialize(
            short_key_groups.orderBy(F.desc("count"))
            .limit(BROADCAST_GROUPS)
            .select(*phrase_ids.columns)
        )
    )
    cold_groups = materialize(groups.join(hot_groups, key, "anti"))
    cold_candidates = apply_bloom_filter(candidates, cold_groups, ", ".join(key)).join(
        hot_groups, key, "anti"
    )
    cold_matches = join_salted(
        cold_candidates,
        cold_groups.select(*phrase_ids.columns),
        key,
        spread_by=["run", "piece"],
        key_counts=cold_groups,
    )
    repartitioned = cold_matches.select(*_POSITION_KEY, "phrase").repartition(
        n_buckets, "run"
    )
    return (
        candidates.join(hot_groups, key)
        .select(*_POSITION_KEY, "phrase")
        .union(repartitioned)
    )


@contextmanager
def _persist_bucketed(
    occurrences: DataFrame, n_buckets: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Write occurrences to shared storage in sorted buckets, and yield tables sorted by ``position`` and ``previous``.

    The two sort orders are identical, but declaring both to Spark takes two tables over the same files. The tables are
    dropped from the catalog on exit.
    """
    spark = occurrences.sparkSession
    path = new_scratch_folder(occurrences.sparkSession, "occurrences")
    df = occurrences.selectExpr("*", "position - 1 AS previous")
    table_names = [f"occurrences_{uuid.uuid4().hex}" for _ in _HEAD_TAIL_KEY]
    schema_ddl = df.schema.toNullable().toDDL()
    try:
        df.write.bucketBy(n_buckets, "run").sortBy(*_POSITION_KEY).saveAsTable(
            table_names[0], "parquet", path=path
        )
        bucket_spec = f"CLUSTERED BY (run) SORTED BY (run, piece, previous) INTO {n_buckets:d} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_names[1]} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {literal(path)}"
        )
        yield spark.table(table_names[0]), spark.table(table_names[1])
    finally:
        for name in table_names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def _extended(relation: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Self-join occurrences, pairing each frequent phrase (``head``) with the one starting a word later (``tail``)."""
    heads = relation[0].selectExpr(*_POSITION_KEY, "phrase AS head")
    tails = (
        relation[1]
        .filter("previous >= 0")
        .selectExpr("run", "piece", "previous AS position", "phrase AS tail")
    )
    return heads.join(tails.hint("merge"), _POSITION_KEY)


def _resolve_phrase_words(levels: list[DataFrame]) -> DataFrame:
    """Resolve phrase ids to words and to prefix and suffix counts, deriving each level from the one a word shorter."""
    previous = levels[0].selectExpr(
        "*", "array(count) AS head_counts", "array(count) AS tail_counts"
    )
    resolved = []
    for level in levels[1:]:
        subphrases = level.selectExpr("explode(array(head, tail)) AS phrase", "count")
        resolved.append(
            previous.join(
                subphrases.groupBy("phrase").agg(F.max("count").alias("longer")),
                "phrase",
                "left",
            )
        )
        heads = previous.selectExpr("phrase AS head", "lang", "words", "head_counts")
        tails = previous.selectExpr(
            "phrase AS tail", "element_at(words, -1) AS last_word", "tail_counts"
        )
        with_heads = join_salted(level, heads, ["head"], spread_by=["phrase"])
        joined = join_salted(
            with_heads,
            tails,
            ["tail"],
            spread_by=["phrase"],
            key_counts=level.groupBy("tail").count(),
        )
        to_append = {
            "words": "last_word",
            "head_counts": "count",
            "tail_counts": "count",
        }
        extended = joined.withColumns(
            {
                name: F.array_append(name, F.col(source))
                for name, source in to_append.items()
            }
        )
        previous = materialize(extended.select(*previous.columns))
    phrases = reduce(
        DataFrame.unionByName, resolved, previous.selectExpr("*", "0L AS longer")
    )
    output_columns = ["lang", "words", "count", "head_counts", "tail_counts"]
    return phrases.selectExpr(*output_columns, "coalesce(longer, 0) AS longer_count")
