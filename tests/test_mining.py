"""Distance joins, association rules, JSON paths and page blocks, on edge cases missing from the sample tables."""

import json
import random

import pytest

from portalyard.operators import spatial
from portalyard.operators.catalog.json_paths import catalog_json_paths
from portalyard.operators.datasets.places import find_nearby_rows
from portalyard.operators.datasets.type_rules import cell_type_rules
from portalyard.operators.documents.blocks import pdf_blocks
from portalyard.operators.documents.layouts import parse_layouts
from tests.brute_force import datasets, loading, relations
from tests.comparing import assert_rows
from tests.odd_rows import make_catalog_file, records, rows

COLUMNS = ((0, "L"), (220, "R"))


def make_edge_case_locations():
    """Build location records covering spatial edge cases.

    Includes a dense cluster, both poles, the antimeridian, one point shared by a third of the rows,
    and malformed or borderline coordinates.
    """
    rng = random.Random(10)

    def random_point():
        cluster = 8 + rng.gauss(0, 0.006), 50 + rng.gauss(0, 0.004)
        pole = rng.uniform(-180, 180), rng.choice([-1, 1]) * (90 - rng.random() / 100)
        antimeridian = (
            rng.choice([-1, 1]) * (180 - rng.random() / 100),
            rng.random() / 100,
        )
        return [
            f"{degrees:.5f}"
            for degrees in rng.choice(
                [cluster, cluster, pole, antimeridian, (8, 50), (8, 50)]
            )
        ]

    malformed = [
        ["POINT (181 0)", 8, 50],
        ["POINT (8 50) ", 0, 0],
        ["POINT (8  50)", "8e0", " 50"],
        [None, 8, "n/a"],
    ]
    return [
        *(
            row
            for n in range(3)
            for row in records(
                f"p{n}/spot-list.csv", "Lon,LAT", *(random_point() for _ in range(150))
            )
        ),
        *records(
            "p/geom-list.tsv",
            ["id", "where"],
            *([n, "POINT ({} {})".format(*random_point())] for n in range(150)),
        ),
        *records(
            "p/both-ways.csv",
            "shape,easting,northing",
            *malformed,
            [None, 180, 90],
            [None, 1, 1, "POINT (8 50)"],
        ),
    ]


@pytest.mark.parametrize("block_sites", [4, spatial.SITES_PER_BLOCK])
def test_nearby_rows_match_brute_force_for_any_block_size(
    table, as_if_huge, block_sites
):
    location_records = make_edge_case_locations()
    result = find_nearby_rows(
        table("dataset_records", location_records + location_records[:30]),
        block_sites=block_sites,
    )
    assert_rows(result, relations.nearby_rows({"dataset_records": location_records}))


def test_distance_join_prunes_most_block_pairs_in_dense_area(spark, monkeypatch):
    def spy_measured(pairs, blocks, radius_m):
        pair_fractions.append(pairs.count() / blocks.count() ** 2)
        return original_measured(pairs, blocks, radius_m)

    original_measured = spatial._measured
    pair_fractions = []
    monkeypatch.setattr(spatial, "_measured", spy_measured)
    grid_exprs = "8 + id % 77 / 1e4 AS lon", "50 + id DIV 77 / 2e4 AS lat"
    points = spark.range(6000).selectExpr("id % 3 AS group", "id", *grid_exprs)
    assert_rows(
        spatial.neighbours_within(points, 1000, block_sites=16)
        .groupBy("n_near")
        .count(),
        [(4000, 6000)],
    )
    assert pair_fractions[0] < 0.15


@pytest.mark.parametrize("block_baskets", [7, 2048])
def test_rules_match_brute_force_for_any_block_size(table, block_baskets):
    rng = random.Random(11)
    cell_values = [None, 1, 1.5, "a"]

    def random_row():
        a, b, *noise = (rng.choice(cell_values) for _ in range(5))
        a_and_b = "x" if a and b else None
        null_if_a_is_text = None if (a == "a") != (rng.random() < 0.01) else 1
        a_xor_b = 2.5 if (a is None) != (b is None) or rng.random() < 0.05 else 2
        return [a, "constant", b, *noise, a_and_b, null_if_a_is_text, a_xor_b]

    tables = {
        "dataset_records": records(
            "p/rule-file.csv", list("abcdefghi"), *(random_row() for _ in range(900))
        )
    }
    expected = datasets.cell_type_rules(tables)
    assert {((0,), ("text",), 7, "null"), ((0, 2), ("text", "real"), 6, "text")} <= {
        rule[1:5] for rule in expected
    }
    records_df = table("dataset_records", tables["dataset_records"])
    assert_rows(cell_type_rules(records_df, block_baskets=block_baskets), expected)


def test_json_paths_handle_deep_nesting_and_unusual_keys(table):
    deeply_nested = json.loads('{"a":[' * 150 + "1e999" + "]}" * 150, parse_float=str)
    ambiguous = {"a.b": 1, "a": {"b": 2.5, "": {"x y": [[], [None, True], {}]}}}
    ambiguous |= {"c[]": "{}", "c": ["[1]", 10**50], "É\n": None}
    duplicate_keys = (
        b'{"results": [{"a": 1, "\\u0061": {"b": 1e999}}, "{\\"a\\": 1}", [null]]}'
    )
    files = rows(
        "crawl_files",
        ("a.json", 1, 0, make_catalog_file(deeply_nested, ambiguous, ambiguous, None)),
        ("b.json", 1, 0, duplicate_keys),
    )
    assert_rows(
        catalog_json_paths(table("crawl_files", files * 2)),
        loading.catalog_json_paths({"crawl_files": files}),
    )


def test_two_columns_under_a_heading_do_not_interleave(table):
    lines = (
        (50 + 12 * n, left, 180, f"{side}{n}")
        for n in range(2)
        for left, side in COLUMNS
    )
    boxes = [(0, 0, 400, "Title"), *lines]
    boxes_xml = "".join(
        f'<text top="{t}" left="{x}" width="{w}" height="10">{text}</text>'
        for t, x, w, text in boxes
    )
    parsed = parse_layouts(
        table(
            "layout_docs",
            [(1, None, f"<pdf2xml><page/><page>{boxes_xml}</page></pdf2xml>")],
        )
    )
    assert_rows(
        pdf_blocks(parsed),
        [
            (1, 1, 0, [0], "Title"),
            (1, 1, 1, [1, 3], "L0\nL1"),
            (1, 1, 2, [2, 4], "R0\nR1"),
        ],
    )
