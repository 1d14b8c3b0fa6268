"""Edge-case tests for every operator and stage: nulls, duplicates, long texts, column conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from portalyard.llm import queries
from portalyard.llm.bpe import with_token_ids
from portalyard.llm.decontamination import decontaminate
from portalyard.llm.fill_in_middle import with_fill_in_middle
from portalyard.llm.fingerprints import with_fingerprints
from portalyard.llm.jaccard import jaccard_groups
from portalyard.llm.pii import with_pii_redaction
from portalyard.llm.relative_lz import remove_earlier_passages
from portalyard.llm.sharding import assign_shards
from portalyard.llm.suffix_dedup import remove_repeated_bytes
from portalyard.llm.token_counts import WordPieceCounter, with_token_counts
from portalyard.llm.toxicity import fit_toxicity, with_toxicity
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import documents

LONG_TEXT = " ".join(
    f"n{number:x}".translate(str.maketrans("0123456789", "ghijklmnop"))
    for number in range(150_000)
)
ROWS = [
    (1, None),
    (2, ""),
    (None, "some words"),
    (4, LONG_TEXT),
    (5, "twice"),
    (5, "same id"),
]
CONFLICTING_COLUMNS = (
    "fields found placement rank document text_hash spans start end size key node count range position content"
    " Score n_words n_tokens item_ids shard sketch a.b form Sample prefix_chars"
).split()


@pytest.fixture(scope="module")
def operators(spark, codec, detector):
    benchmark_df = spark.createDataFrame(
        [(1, "some words")], "item_id int, text string"
    )
    return [
        remove_earlier_passages,
        with_fingerprints,
        lambda df: with_token_ids(df, codec),
        jaccard_groups,
        lambda df: decontaminate(df, benchmark_df),
        lambda df: with_toxicity(df, fit_toxicity(df)),
        lambda df: with_token_counts(df, WordPieceCounter(["n"], ["g"])),
        lambda df: with_pii_redaction(df, detector),
        lambda df: assign_shards(df, 3),
        remove_repeated_bytes,
        with_fill_in_middle,
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.when(F.col("doc_id") > 1, name) for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("number", range(11))
def test_operators_ignore_conflicting_columns_and_handle_empty_input(
    spark, operators, number
):
    operator = operators[number]
    df = documents(spark, [*ROWS, ROWS[-2]])
    baseline_df = operator(df)
    conflicting_df = operator(with_conflicting_columns(df))
    assert baseline_df.count() == len(ROWS) + 1
    assert rows_of(conflicting_df.select(*baseline_df.columns)) == rows_of(baseline_df)
    assert len({name.lower() for name in conflicting_df.columns}) == len(
        conflicting_df.columns
    )
    empty_df = operator(documents(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_leave_clean_edge_case_documents_unchanged(spark, small_corpus, stage):
    df = with_conflicting_columns(
        documents(spark, [(doc_id and doc_id + 10**6, text) for doc_id, text in ROWS])
    )
    result_df = stage(spark, df.drop("n_tokens"), small_corpus.folder).drop(
        "token_ids", "n_tokens"
    )
    assert_rows(result_df, rows_of(df.drop("n_tokens")))
    empty_df = queries.read_table(spark, small_corpus.folder, "documents").limit(0)
    assert stage(spark, empty_df, small_corpus.folder).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_duplicates_consistently_and_overwrite_only_output_columns(
    spark, small_corpus, name, stage
):
    doc_id = "1000007" if name == "near_duplicates" else "no number"
    rows = [(doc_id, "some words")] * 2 + [(doc_id, "other words")] + [(None, None)] * 2
    df = spark.createDataFrame(rows, "doc_id string, text string").selectExpr(
        "*", "-1 AS n_tokens", "0 AS token_ids"
    )
    retained_rows = rows[1:-1] if name == "near_duplicates" else rows
    expected = [
        (*row, 2 * bool(row[1]) if name == "byte_pair_encoding" else -1)
        for row in retained_rows
    ]
    result_df = stage(spark, df, small_corpus.folder)
    assert result_df.columns == df.columns
    assert_rows(result_df.drop("token_ids"), expected)
