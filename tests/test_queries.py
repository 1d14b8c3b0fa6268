"""Check every deterministic query against its brute-force implementation and its SQL statement, if it has one."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import UTC, datetime
from importlib import import_module

import duckdb
import pytest

from portalyard.plans import duckdb_sql, queries_with_sql
from tests.comparing import assert_rows, rows_of
from tests.sessions import with_strategies_for_huge_tables

QUERY_MODULES = (
    "loading",
    "catalog",
    "search",
    "datasets",
    "relations",
    "documents",
    "feeds",
)

QUERIES = [
    pytest.param(query, expected, id=name)
    for module_name in QUERY_MODULES
    for name, query in inspect.getmembers(
        import_module(f"portalyard.plans.{module_name}"), inspect.isfunction
    )
    if not name.startswith("_")
    and (
        expected := getattr(
            import_module(f"tests.brute_force.{module_name}"), name, None
        )
    )
]


def assert_checksums_stand_for_documents(result, expected):
    assert_rows(result.drop("stable_checksum"), [row[:-1] for row in expected])
    documents = {row[:2]: row[-1] for row in expected}
    rows = rows_of(result)
    for left in rows:
        for right in (row for row in rows if row[0] == left[0]):
            assert (left[-1] == right[-1]) == (
                documents[left[:2]] == documents[right[:2]]
            )


def assert_matches_sql(result, data, sql):
    with duckdb.connect() as connection:
        for name in data.tables:
            connection.read_parquet(f"{data.folder}/{name}.parquet").create_view(name)
        sql_result = connection.sql(sql)
        assert sql_result.columns == result.columns
        rows = sql_result.fetchall()
    timezones = [
        UTC if spark_type == "timestamp" else None for _, spark_type in result.dtypes
    ]
    localized_rows = [
        [
            v.replace(tzinfo=tz) if isinstance(v, datetime) else v
            for v, tz in zip(row, timezones)
        ]
        for row in rows
    ]
    assert_rows(result, localized_rows)


def check(spark, data, case, query, expected):
    expected_rows = expected(data.tables)
    assert (
        expected_rows or case != "odd"
    ), "the odd rows should give every query something to find"
    result = query(spark, data.folder)
    assert_matches = (
        assert_checksums_stand_for_documents
        if "stable_checksum" in result.columns
        else assert_rows
    )
    assert_matches(result, expected_rows)
    if case == "sample" and query.__name__ in queries_with_sql():
        assert_matches_sql(result, data, duckdb_sql(query.__name__))


@pytest.fixture(scope="module", params=["sample", "odd", "as_if_huge", "empty"])
def checks(request, spark):
    """Submit a check for each selected query on one input case and yield the futures, keyed by query.

    Small Spark jobs spend most of their time waiting, so four run concurrently.
    """
    case = request.param
    data = request.getfixturevalue("other_odd" if case == "as_if_huge" else case)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with (
        with_strategies_for_huge_tables(spark)
        if case == "as_if_huge"
        else nullcontext()
    ):
        pool = ThreadPoolExecutor(4)
        yield {
            params["query"]: pool.submit(
                check, spark, data, case, params["query"], params["expected"]
            )
            for params in selected_params
            if params["checks"] == case
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, expected", QUERIES)
def test_query(checks, query, expected):
    checks[query].result()


def test_every_sql_statement_belongs_to_a_tested_query():
    assert set(queries_with_sql()) <= {query.id for query in QUERIES}
