"""The overlap join with co-located members, and with elements too frequent to co-locate."""

import pytest

from portalyard.operators import overlap
from tests.comparing import assert_rows
from tests.explaining import get_shuffle_columns, written_plans


@pytest.mark.parametrize("common_members", [100, 10_000])
def test_shuffles_members_once_and_keeps_pairs_with_frequent_elements(
    spark, monkeypatch, as_if_huge, common_members
):
    monkeypatch.setattr(overlap, "COMMON_MEMBERS", common_members)
    members = spark.range(4000).selectExpr(
        "IF(id % 10 < 6, -1 - id % 10, id DIV 20 * 10 + id % 10) AS x",
        "id DIV 10 AS set_id",
        *("10 AS size", "9 AS needed", "true AS is_target", "2 AS weight"),
    )
    with written_plans() as plans:
        pairs = overlap.overlap_join(
            members.selectExpr("*", "pmod(x, 3) AS share"),
            ["x", "share"],
            together=["share"],
        )
    assert_rows(pairs, [(n, 10, n ^ 1, 10, 10, 20) for n in range(400)])
    assert sum("is_target#" in columns for columns in get_shuffle_columns(*plans)) == 1
