"""Selection of blocking keys from the values that co-occur with names. The company names are synthetic."""

from portalyard.operators.datasets import linkage
from portalyard.sources.scratch import materialize
from tests.comparing import assert_rows


def test_selects_only_blocking_keys_whose_most_frequent_names_are_similar(spark):
    similar = ["Marlowe Roofing", "Marlow Roofin"]
    unrelated = [
        "Oak Bakery",
        "Quill Press",
        "Zenith Taxis",
        "Harbour Fish",
        "Iris Dental",
    ]
    mentions = [
        *((name, [1, 2]) for name in similar),
        *((name, [2, 3]) for name in 2 * unrelated),
        ("Lone Star", []),
    ]
    mentions_df = spark.createDataFrame(
        [
            ("p", "firm", "p/aaaa-0001.csv", record_no, *mention)
            for record_no, mention in enumerate(mentions)
        ],
        "portal string, kind string, path string, record_no long, name string, clues array<long>",
    )
    spellings = materialize(linkage._count_spellings(mentions_df))
    assert_rows(
        linkage._select_blocking_keys(
            mentions_df, spellings, linkage._aggregate_normalized_forms(spellings)
        ),
        [(1,)],
    )
