"""Tests for shuffle behavior when detecting erroneous cells."""

from portalyard.operators.datasets.cleaning import propose_cell_repairs
from tests.comparing import assert_rows
from tests.explaining import get_shuffle_columns, written_plans
from tests.odd_rows import records


def test_column_pairs_are_prefiltered_without_a_shuffle(table):
    lines = ([n, n % 3, f"ward {n % 3}" if n else None] for n in range(60))
    with written_plans() as plans:
        repairs_df = propose_cell_repairs(
            table("dataset_records", records("p/aaaa-0001.csv", "id,code,name", *lines))
        )
    assert_rows(repairs_df, [("p/aaaa-0001.csv", 1, 2, None, "ward 0", 1, 19)])
    assert not any(
        "determinants#" in columns for columns in get_shuffle_columns(*plans)
    )
