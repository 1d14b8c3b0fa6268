"""Parity tests for reports that have an equivalent DuckDB SQL query."""

import duckdb
import pytest

from portalyard.llm import queries
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    "report", [queries.fill_in_middle_samples, queries.top_collocations]
)
def test_report_matches_duckdb_query(spark, corpus, report):
    result_df = report(spark, corpus.folder)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus.folder}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.duckdb_sql(report.__name__))
        assert expected.columns == result_df.columns
        assert_rows(result_df, expected.fetchall())
