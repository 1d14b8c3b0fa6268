"""Tests for comparing documents with adjacent documents and with their revisions."""

import statistics

import pytest

from portalyard.llm import queries
from portalyard.llm.comparisons import fingerprint_report, with_next_text
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_overlapping_documents


def jaccard(text_a, text_b):
    a = brute_force.shingles(text_a, 5)
    b = brute_force.shingles(text_b, 5)
    return len(a & b) / len(a | b) if a | b else 1


@pytest.mark.parametrize("n_rows", [0, 1, None])
def test_with_next_text_handles_null_and_duplicate_ids(spark, n_rows):
    rows = make_overlapping_documents(2)[:n_rows]
    sorted_rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (brute_force.rank(row[0]), row[1]),
    )
    assert_rows(
        with_next_text(documents(spark, rows)),
        [(*row, sorted_rows[i - 1][1]) for i, row in enumerate(sorted_rows)],
    )


def test_full_document_estimates_are_close_to_exact_jaccard(spark, corpus):
    paired_df = with_next_text(queries.read_table(spark, corpus.folder, "documents"))
    revisions_df = paired_df.selectExpr(
        "*",
        "concat(substring(text, 300), left(next_text, 300)) AS edited_text",
        "1 AS own",
    )
    rows_by_id = {row.doc_id: row for row in revisions_df.collect()}
    errors = []
    for actual in fingerprint_report(revisions_df).collect():
        source = rows_by_id.pop(actual.doc_id)
        assert (actual.n_chars, actual.edited_sha256) == (
            len(source.text),
            brute_force.sha256(source.edited_text),
        )
        errors.append(actual.near_edited - jaccard(source.text, source.edited_text))
        errors.append(actual.near_next - jaccard(source.text, source.next_text))
    assert (
        not rows_by_id
        and abs(statistics.mean(errors)) < 0.005
        and max(map(abs, errors)) < 0.18
    )
