"""Tests for approximate sketches, multi-block files, lossless normalization and record linkage."""

import math
import random

import pytest
from portalyard.operators.datasets import (
    cleaning,
    dependencies,
    linkage,
    profiling,
    relations,
)
from portalyard.sources.inputs import read_input
from tests.brute_force import relations as expected
from tests.brute_force import terms
from tests.comparing import assert_rows, rows_of
from tests.odd_rows import records


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def values_by_column(data):
    return {
        (d.path, cid): d.filled(cid)
        for d in terms.datasets(data.tables)
        for cid in d.cids
    }


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    columns = values_by_column(data)
    estimates = rows_of(
        profiling.approx_column_distinct(
            read_input(spark, data.folder, "dataset_records")
        )
    )
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(values)) for key, values in columns.items()
    )
    for path, cid, n_values, estimate in estimates:
        exact = len(set(columns[path, cid]))
        assert min(n_values, 1) <= estimate <= n_values
        assert abs(estimate - exact) <= max(0.03 * exact, 1)


def test_approx_quantiles_are_within_tolerance(spark, data):
    columns = {
        key: sorted(map(float, filter(terms.is_numeric, values)))
        for key, values in values_by_column(data).items()
    }
    estimates = rows_of(
        profiling.approx_column_quantiles(
            read_input(spark, data.folder, "dataset_records")
        )
    )
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(numbers)) for key, numbers in columns.items() if numbers
    )
    for path, cid, n, *quantiles in estimates:
        for probability, estimate in zip(profiling.QUANTILES.values(), quantiles):
            min_rank = max(math.floor((probability - 0.01) * n), 1)
            max_rank = math.ceil((probability + 0.01) * n)
            assert estimate in columns[path, cid][min_rank - 1 : max_rank]


def test_key_overlap_estimates_are_within_tolerance(spark, data):
    exact = expected.identifier_similarities(data.tables)
    pairs_df = relations.key_overlap(read_input(spark, data.folder, "dataset_records"))
    estimates = {row[:4]: row[4] for row in rows_of(pairs_df)}
    assert {
        pair for pair, similarity in exact.items() if similarity >= 0.6
    } <= estimates.keys()
    assert all(
        exact[pair] >= 0.3 and abs(exact[pair] - estimate) <= 0.15
        for pair, estimate in estimates.items()
    )


def test_rejects_keys_and_dependencies_that_hold_only_within_blocks(table):
    def make_row(n):
        return [
            n,
            n % 512,
            n // 512,
            n % 7,
            n % 7 + n // 512,
            n % 7 if n % 300 else "slip",
            n % 1499,
            n % 2,
        ]

    tables = {
        "dataset_records": records(
            "p/long-file.csv", list("abcdefgh"), *map(make_row, range(1, 1501))
        )
    }
    records_df = table("dataset_records", tables["dataset_records"])
    assert_rows(
        dependencies.candidate_keys(records_df), expected.candidate_keys(tables)
    )
    assert_rows(
        dependencies.functional_dependencies(records_df),
        expected.functional_dependencies(tables),
    )


def test_cell_repairs_use_best_supported_proposal_across_blocks(table):
    rows = [[f"P{n % 150}", f"D{n % 15}", f"Déjà {n % 15} Quay"] for n in range(1500)]
    errors = (
        (3, 2, None),
        (600, 2, "DÉJÀ 0 QUA"),
        (700, 2, "Déjà 10 Quai"),
        (9, 1, " "),
        (9, 2, None),
    )
    for row_index, cid, value in errors:
        rows[row_index][cid] = value
    tables = {
        "dataset_records": records("p/long-file.csv", "Parcel,District,Name", *rows)
    }
    expected_repairs = expected.repaired_cells(tables)
    assert sorted((row[1], row[2], row[5]) for row in expected_repairs) == [
        (4, 2, 1),
        (10, 1, 0),
        (10, 2, 0),
        (601, 2, 1),
    ]
    assert_rows(
        cleaning.propose_cell_repairs(
            table("dataset_records", tables["dataset_records"])
        ),
        expected_repairs,
    )


def test_links_names_with_multiple_typos_or_missing_word_when_other_fields_match(table):
    # The firms and licence numbers are synthetic. Each firm has a look-alike with two different letters and its own licence.
    rng = random.Random(7)

    def drop_random_char(word):
        index = rng.randrange(1, len(word))
        return word[:index] + word[index + 1 :]

    names = [
        ["".join(rng.choices("abcdefghik", k=8)), "Plumbing", "Services"]
        for _ in range(100)
    ]
    names += [["yz" + name[2:], *trade] for name, *trade in names]
    variants = [
        lambda a, b, c: (drop_random_char(a), drop_random_char(b), c),
        lambda a, b, c: (a, b),
        lambda a, b, c: (drop_random_char(a), c),
    ]
    firm_rows = [
        [" ".join(words), f"LIC-{n}", "active"] for n, words in enumerate(names)
    ]
    case_rows = [
        [" ".join(rng.choice(variants)(*words)), f"LIC-{n}", "active"]
        for n, words in enumerate(names)
    ]
    header = "Firm,No,State"
    input_rows = records("p/firm-list.csv", header, *firm_rows) + records(
        "p/case-list.csv", header, *case_rows
    )
    linked = rows_of(
        linkage.link_records(table("dataset_records", input_rows)).select(
            "entity_id", "record_no"
        )
    )
    assert (
        len(linked) == 400
        and len(set(linked)) == len({entity for entity, _ in linked}) == 200
    )


def test_linkage_resolves_borderline_matches_by_other_fields_and_keeps_all_mentions(
    table,
):
    # The firms, addresses and phone numbers are synthetic.
    firm_rows = [
        ["Corner Bakery", "Acme Tools", "555-0101", "Hauptstrasse 12"],
        ["Kessler Plumbing", "Abc", "555-0102", "Old Quay"],
        ["Harbour Roofing Ltd", "???", "555-0103", None],
    ]
    case_rows = [
        ["Corner Bakary", "Tools Acme Inc", "555-0101", "12 Hauptstraße"],
        ["Cessler Plumbing", "Abd Ltd", "555-0102", "Hauptstrasse 12"],
        ["Harbour Roofing", "Harbour Rooting LLC", "555-0999", None],
    ]
    input_rows = [
        *records(
            "p/firm-list.csv", "Licensee,Parent Company,Phone,Address", *firm_rows
        ),
        *records("p/case-list.csv", "Vendor,Paid To,Phone,Where", *case_rows),
    ]
    linked = rows_of(
        linkage.link_records(table("dataset_records", input_rows)).select(
            "entity_id", "mention"
        )
    )
    assert sorted(
        [mention for _, mention in group]
        for group in terms.group_by_key(linked, lambda row: row[0]).values()
    ) == [
        ["12 Hauptstraße", "Hauptstrasse 12", "Hauptstrasse 12"],
        ["???"],
        ["Abc", "Abd Ltd"],
        ["Acme Tools", "Tools Acme Inc"],
        ["Cessler Plumbing", "Kessler Plumbing"],
        ["Corner Bakary", "Corner Bakery"],
        ["Harbour Roofing", "Harbour Roofing Ltd"],
        ["Harbour Rooting LLC"],
        ["Old Quay"],
    ]


def test_value_shared_by_unrelated_names_is_not_match_evidence(table):
    # The firms, their misspellings and the licence number are synthetic.
    misspelt = ["Acmo", "Acne", "Akme", "Ecme", "Acmi", "Acre"]
    unrelated = ["Bolt", "Boat", "Cider", "Dune", "Fig", "Gravel"]
    firm_rows = [[name, "LIC-0001"] for name in ["Acme", "Acme", *misspelt]] + [
        [name, "pending"] for name in unrelated
    ]
    linked_df = linkage.link_records(
        table("dataset_records", records("p/firm-list.csv", "Firm,Licence", *firm_rows))
    )
    expected_names = [(name, "Acme") for name in ["Acme", "Acme", *misspelt]] + [
        (name, name) for name in unrelated
    ]
    assert_rows(linked_df.select("mention", "entity_name"), expected_names)


def test_linkage_precision_and_recall_on_injected_variants(table):
    # The firms are synthetic. Each has a look-alike that differs by one letter but is a distinct firm.
    rng = random.Random(6)

    def add_typo(word):
        index = rng.randrange(len(word))
        return word[:index] + rng.choice("qxz") + word[index + 1 :]

    names = [
        ("".join(rng.choices("abcdefghik", k=7)), rng.choice(["Roofing", "Bakery"]))
        for _ in range(100)
    ]
    names += [(name[:3] + "y" + name[4:], trade) for name, trade in names]
    variants = [
        lambda a, b: f"{add_typo(a)} {b} Ltd",
        lambda a, b: f"{b} {a} Ltd",
        lambda a, b: f"{a} {add_typo(b)}",
    ]
    firm_rows = [
        [f"{name} {trade} Ltd", f"tel {n}"] for n, (name, trade) in enumerate(names)
    ]
    case_rows = [
        [rng.choice(variants)(*words), f"tel {n}"] for n, words in enumerate(names)
    ]
    input_rows = records("p/firm-list.csv", "Firm,Phone", *firm_rows) + records(
        "p/case-list.csv", "Firm,Phone", *case_rows
    )
    linked = rows_of(
        linkage.link_records(table("dataset_records", input_rows)).select(
            "entity_id", "record_no"
        )
    )
    n_true_positives = len(linked) - len(set(linked))
    n_linked_pairs = sum(
        math.comb(len(group), 2)
        for group in terms.group_by_key(linked, lambda row: row[0]).values()
    )
    assert (
        len(linked) == 400
        and n_true_positives >= 0.98 * n_linked_pairs
        and n_true_positives >= 0.98 * 200
    )


def test_linkage_merges_variants_but_not_similar_distinct_entities(table):
    # The firms and addresses are synthetic.
    firm_rows = [
        ["Müller & Sons, Ltd.", "12B", "Mill Straße"],
        ["Corner Bakery", "7", "Balbre Road"],
        ["Depot 41", "7", "Galbre Road"],
    ]
    case_rows = [
        ["MULLER AND SONS LIMITED", "12b mill strasse"],
        ["Corner Bakrey", "007 Balbre Rd"],
        ["Depot 4", "7 Galbre Roa"],
        ["Corker Bakery", "8 Balbre Road"],
    ]
    input_rows = [
        *records(
            "p/firm-list.csv",
            "Firm Name,Door No,Street",
            *firm_rows * 2,
            "Firm Name,Door No,Street",
        ),
        *records("p/case-list.csv", "contractor,Address", *case_rows),
        *records("other-town/firm-list.csv", "Vendor", "Corner Bakery"),
    ]
    linked_df = linkage.link_records(table("dataset_records", input_rows))
    entities = terms.group_by_key(
        rows_of(linked_df.select("entity_id", "mention").distinct()), lambda row: row[0]
    )
    assert sorted(
        [mention for _, mention in mentions] for mentions in entities.values()
    ) == [
        ["007 Balbre Rd", "7 Balbre Road"],
        ["12B Mill Straße", "12b mill strasse"],
        ["7 Galbre Roa", "7 Galbre Road"],
        ["8 Balbre Road"],
        ["Corker Bakery"],
        ["Corner Bakery"],
        ["Corner Bakery", "Corner Bakrey"],
        ["Depot 4"],
        ["Depot 41"],
        ["MULLER AND SONS LIMITED", "Müller & Sons, Ltd."],
    ]
    typo_df = linked_df.filter("mention = 'Corner Bakrey'").select(
        "entity_name", "match", "n_rows", "n_datasets"
    )
    assert_rows(typo_df, [("Corner Bakery", "spelling", 3, 2)])


def test_linked_firms_match_licence_numbers(spark, large_sample):
    """Use licence numbers as ground truth. The linkage treats them like any other value in the row."""
    licences = {
        (d.path, record_no): (d.portal, values[d.labels.index("licence no")])
        for d in terms.datasets(large_sample.tables)
        if "licence no" in d.labels
        for record_no, values in d.values.items()
    }
    linked_df = linkage.link_records(
        read_input(spark, large_sample.folder, "dataset_records")
    ).filter("kind = 'firm'")
    linked_rows = rows_of(linked_df.select("path", "record_no", "entity_id", "mention"))
    labelled = [
        (licences[path, record_no], entity, mention)
        for path, record_no, entity, mention in linked_rows
        if (path, record_no) in licences
    ]

    def count_pairs(*key_indices):
        return sum(
            math.comb(len(group), 2)
            for group in terms.group_by_key(
                labelled, lambda row: tuple(row[i] for i in key_indices)
            ).values()
        )

    assert count_pairs(0, 1) / count_pairs(1) > 0.98
    assert count_pairs(0, 1) / count_pairs(0) > 0.98
    assert count_pairs(0, 1) > count_pairs(0, 2)
