"""Shuffle behaviour of building row history across dataset editions."""

from portalyard.operators.datasets.editions import row_history
from tests.comparing import assert_rows
from tests.explaining import get_plan_text, get_shuffle_columns
from tests.odd_rows import records


def test_row_values_are_shuffled_once_to_join_with_versions(table):
    editions = [["a,1", "b,1"], ["a,1", "b,2"], ["b,2"]]
    files = (records("p/aaaa-0001.csv", "id,fee", *lines) for lines in editions)
    rows = [
        record | {"edition_no": edition_no}
        for edition_no, file in enumerate(files, 1)
        for record in file
    ]
    history = row_history(table("dataset_editions", rows))
    assert (
        sum(
            "row_values#" in columns
            for columns in get_shuffle_columns(get_plan_text(history))
        )
        == 1
    )
    assert_rows(
        history.select(
            "row_values", "version_no", "first_edition", "last_edition", "ended_by"
        ),
        [
            (["a", "1"], 1, 1, 2, "removed"),
            (["b", "1"], 1, 1, 1, "changed"),
            (["b", "2"], 2, 2, 3, None),
        ],
    )
