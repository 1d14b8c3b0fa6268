"""Data skew: a file, record, portal or resource with a large share of all rows must not end up in one partition."""

import json
from datetime import UTC, datetime

import pytest

from portalyard.operators.catalog.changes import resource_history
from portalyard.operators.catalog.columns import nest_catalog
from portalyard.operators.datasets.records import data_rows
from portalyard.operators.datasets.relations import build_join_graph, joinable_groups
from portalyard.sources.scratch import materialize
from tests.brute_force import catalog as expected
from tests.comparing import assert_rows, rows_of
from tests.odd_rows import envelope, records, rows


def largest_partition_fraction(df):
    sizes = [
        size
        for _, size in rows_of(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_huge")
def test_huge_file_with_heavily_duplicated_record_is_partitioned_evenly(spark):
    record_no_expr = "IF(id % 3 = 0, 7, id DIV 3 * 2 + id % 3 - 1) AS record_no"
    skewed_df = materialize(
        spark.range(150_000).selectExpr(
            "'p/huge-file.csv' AS path", record_no_expr, "'a,b' AS record_text"
        )
    )
    assert data_rows(skewed_df).count() == 99_999
    assert largest_partition_fraction(data_rows(skewed_df)) < 0.2


@pytest.mark.usefixtures("as_if_huge")
def test_history_of_hot_resource_with_identical_timestamps_is_partitioned_evenly(table):
    change_time = datetime(2024, 2, 1, tzinfo=UTC)
    change_types = ["update", "update", "delete"]
    tables = {
        "stored_resources": rows(
            "stored_resources",
            ("busy-busy", "a", json.dumps(envelope(None, name="First"))),
        ),
        "resource_changes": rows(
            "resource_changes",
            *(
                (n, "busy-busy", str(n), change_types[n % 3], change_time, None)
                for n in range(900)
            ),
        ),
    }
    history = resource_history(
        *(table(name, table_rows) for name, table_rows in tables.items())
    )
    assert_rows(history, expected.resource_history(tables))
    assert largest_partition_fraction(history) < 0.2


@pytest.mark.usefixtures("as_if_huge")
def test_nest_catalog_paginates_large_portal(table):
    stored_rows = rows(
        "stored_resources",
        *((f"page-{n:04d}", "a" if n % 7 else "b", "{}") for n in range(2500)),
    )
    resources = table("stored_resources", stored_rows)
    expected_pages = expected.nest_catalog(
        {"stored_resources": stored_rows, "domain_lists": []}
    )
    assert len(expected_pages) == 4
    assert_rows(nest_catalog(resources, resources), expected_pages)


def test_duplicate_datasets_are_grouped_without_enumerating_pairs(table):
    copies = [
        record
        for n in range(200)
        for record in records(f"p/copy-{n:04d}.csv", "code", *map(str, range(12)))
    ]
    graph = build_join_graph(table("dataset_records", copies))
    assert graph.links.count() == 2
    assert_rows(
        joinable_groups(graph).drop("path").distinct(), [("p/copy-0000.csv", 200)]
    )
