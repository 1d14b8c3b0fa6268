"""Tests for per-column distinct value lists and the data shuffled when comparing columns."""

from portalyard.operators.datasets.records import value_counts, packed_value_counts
from portalyard.operators.datasets.relations import key_overlap
from tests.comparing import assert_rows, rows_of
from tests.explaining import get_shuffle_columns, written_plans
from tests.odd_rows import records


def test_packed_counts_contain_each_value_once_and_are_chunked_for_large_files(
    table, monkeypatch, as_if_huge
):
    monkeypatch.setattr("portalyard.operators.datasets.records.SHORT_FILE_BYTES", 500)
    small_file_records = records("p/aaaa-0001.csv", "a,b", "1,", "1,x", '"torn')
    records_df = table(
        "dataset_records",
        2 * small_file_records
        + records("p/aaaa-0002.csv", "a,b", *([n, n % 3] for n in range(600))),
    )
    packed_df = packed_value_counts(records_df)
    assert_rows(
        packed_df.selectExpr("path", "cid", "inline(counts)"),
        rows_of(value_counts(records_df)),
    )
    assert packed_df.selectExpr("max(size(counts))").first()[0] < 150


def test_key_overlap_shuffles_whole_signatures_instead_of_individual_bands(table):
    files = (
        records(f"p/aaaa-000{i}.csv", "id", *map(str, range(i, 100))) for i in (1, 2)
    )
    with written_plans() as plans:
        pairs_df = key_overlap(
            table("dataset_records", [record for file in files for record in file])
        )
    assert_rows(
        pairs_df.select("path_a", "path_b"), [("p/aaaa-0001.csv", "p/aaaa-0002.csv")]
    )
    assert not any("band#" in columns for columns in get_shuffle_columns(*plans))
