"""Tests for the machine learning models, evaluated by held-out accuracy."""

import json
import random
from collections import Counter

import pytest

from portalyard.jobs import models
from portalyard.operators.learning.meanings import column_meaning_groups
from portalyard.operators.learning.topics import resource_topics
from portalyard.plans import learning
from portalyard.sources.inputs import read_input
from portalyard.sources.store import Store
from tests.brute_force import terms
from tests.comparing import assert_rows, rows_of
from tests.odd_rows import envelope, records, rows


def make_resource_row(number, name, category=None):
    document = envelope(None, name=name) | {
        "classification": {"categories": [category] if category else []}
    }
    return {
        "resource_id": f"test-{number:04d}",
        "domain": None,
        "envelope": json.dumps(document),
    }


def test_category_model_beats_baseline_and_scores_new_resources(
    spark, table, sample, tmp_path
):
    store = models.train_categories(
        read_input(spark, sample.folder, "stored_resources"), str(tmp_path)
    )
    metrics = store.read("accuracy").first()
    assert metrics.accuracy > metrics.commonest_share + 0.5

    new_resources_df = table(
        "stored_resources",
        [
            make_resource_row(1, "Boiler, roof and chimney"),
            make_resource_row(2, "Bus and tram traffic"),
        ],
    )
    suggestions_df = models.suggest_categories(
        Store(spark, str(tmp_path)), new_resources_df
    )
    assert_rows(
        suggestions_df.drop("confidence"),
        [("test-0001", "buildings"), ("test-0002", "transport")],
    )


def test_category_predictions_have_no_label_leakage(table, tmp_path):
    unique_labels_df = table(
        "stored_resources",
        [make_resource_row(n, f"word{n}", f"label{n}") for n in range(30)],
    )
    suggestions = (
        models.train_categories(unique_labels_df, str(tmp_path))
        .read("suggestions")
        .collect()
    )
    assert all(
        row.predicted not in (None, row.label) and 0 <= row.confidence <= 1
        for row in suggestions
    )

    single_row_df = table("stored_resources", [make_resource_row(1, "word", "label")])
    assert_rows(
        models.train_categories(single_row_df, str(tmp_path)).read("suggestions"),
        [("test-0001", "label", None, None)],
    )


def test_column_type_model_beats_baseline_and_scores_new_datasets(
    spark, table, sample, tmp_path
):
    inputs = (
        read_input(spark, sample.folder, name)
        for name in ("dataset_records", "stored_resources")
    )
    metrics = models.train_column_types(*inputs, str(tmp_path)).read("accuracy").first()
    assert metrics.accuracy > metrics.commonest_share + 0.25

    new_records = records(
        "p/test-0001.csv",
        "Sold,Crate Count,Buyer",
        *([f"2020-01-{n}", 7 * n, "Old Mill Bakery"] for n in range(10, 30)),
    )
    suggestions_df = models.suggest_column_types(
        Store(spark, str(tmp_path)), table("dataset_records", new_records)
    )
    assert_rows(
        suggestions_df.select("cid", "predicted"),
        [(0, "calendar date"), (1, "number"), (2, "text")],
    )


@pytest.mark.parametrize(
    "query", [learning.category_suggestions, learning.column_type_suggestions]
)
def test_suggestions_are_independent_of_partitioning(spark, odd, request, query):
    baseline_rows = rows_of(query(spark, odd.folder))
    request.getfixturevalue("as_if_huge")
    assert rows_of(query(spark, odd.folder)) == baseline_rows


def test_topics_align_with_held_out_categories(spark, large_sample):
    categories = {
        key: terms.at(terms.array(r.value, "classification.categories"), 0)
        for key, r in terms.stored(large_sample.tables).items()
    }
    assignments = learning.resource_topics(spark, large_sample.folder).collect()
    topics = terms.group_by_key(
        (row for row in assignments if categories[row.resource_id]),
        lambda row: row.topic_name,
    ).values()
    n_in_majority = sum(
        max(Counter(categories[row.resource_id] for row in topic).values())
        for topic in topics
    )
    assert n_in_majority / sum(map(len, topics)) > 0.75


def get_true_and_predicted_topics(table, **options):
    """Generate resources from 40 synthetic topics and return a (true, predicted) topic pair for each."""
    rng, resource_rows = random.Random(1), []
    for number in range(1600):
        words = " ".join(f"t{number % 40}w{rng.randrange(12)}" for _ in range(8))
        document = (
            envelope(None, name=words)
            if number % 40
            else envelope(None, description=words)
        )
        resource_rows.append((f"test-{number:04d}", None, json.dumps(document)))
    assignments = resource_topics(
        table("stored_resources", rows("stored_resources", *resource_rows)), **options
    ).collect()
    return [(int(row.resource_id[5:]) % 40, row.topic_id) for row in assignments]


def test_recovers_all_synthetic_topics_including_description_only_topic(table):
    pairs = set(get_true_and_predicted_topics(table))
    assert len(pairs) == 40 == len({topic for _, topic in pairs} - {None})


def test_hierarchical_clustering_finds_more_topics_than_max_clusters(table):
    top_pairs = Counter(
        get_true_and_predicted_topics(table, sample_size=400, max_clusters=8)
    ).most_common(40)
    assert [len(set(labels)) for labels in zip(*dict(top_pairs))] == [40, 40] and sum(
        n for _, n in top_pairs
    ) > 0.95 * 1600


@pytest.mark.parametrize(
    "names, n_topics",
    [(["alone"], 0), (["bus", "bus", "x"], 1), (["bus", "bus", "tree", "tree"], 2)],
)
def test_tiny_catalogs_produce_no_spurious_topics(table, names, n_topics):
    resources_df = table(
        "stored_resources", [make_resource_row(n, name) for n, name in enumerate(names)]
    )
    assignments = resource_topics(resources_df).collect()
    assert len(assignments) == len(names)
    assert len({row.topic_id for row in assignments} - {None}) == n_topics


def test_groups_columns_by_description_with_fallback_to_values(table):
    parcel_desc = "Identifier of the parcel that holds the {}."
    date_desc = "Day on which the {} was sold."
    columns_by_path = {
        "a/test-0001.csv": [
            ("Parcel ID", "Text", parcel_desc.format("barn")),
            ("Sold On", "Date", date_desc.format("barn")),
        ],
        "a/test-0002.csv": [
            ("parcel_id", "Text", parcel_desc.format("shed")),
            ("Sold On 2", "Date", date_desc.format("shed")),
        ],
        "b/test-0003.csv": [
            ("Plot Ref", "Text", parcel_desc.format("mill")),
            ("Deed Day", "Date", date_desc.format("mill")),
        ],
        "b/test-0004.csv": [
            ("Plot Ref", "Text", parcel_desc.format("well")),
            ("Deed Day", "Date", date_desc.format("well")),
        ],
        "c/test-0005.csv": [("Flur", "Text", ""), (None, "Text", "")],
    }
    resource_rows = rows(
        "stored_resources",
        *(
            (path[2:11], path[0], json.dumps(envelope(None, columns=columns)))
            for path, columns in columns_by_path.items()
        ),
    )
    record_rows = [
        record
        for n, (path, columns) in enumerate(columns_by_path.items())
        for record in records(
            path,
            [c[0] for c in columns],
            *([f"P{n}{i}", f"202{n}-01-{i}"] for i in range(10, 20)),
        )
    ]
    groups_df = column_meaning_groups(
        table("dataset_records", record_rows), table("stored_resources", resource_rows)
    )
    assert_rows(
        groups_df.select(
            "path", "cid", "group_name", "evidence", "n_columns", "n_portals"
        ),
        [
            (path, cid, name, "values" if path.startswith("c") else "description", 5, 3)
            for path in columns_by_path
            for cid, name in enumerate(["parcel id", "deed day"])
        ],
    )


def test_only_synonymous_sample_columns_share_a_group(spark, sample):
    synonyms = [
        ("Parcel ID", "Plot Ref"),
        ("House Number", "Door No"),
        ("Licence No", "Firm Ref"),
        ("Firm Name", "Contractor"),
    ]
    synonyms += [
        ("Lat", "Northing"),
        ("Lon", "Easting"),
        ("District Code",),
        ("Class Code",),
        ("Street", "Street Name"),
    ]
    rows_by_name = terms.group_by_key(
        learning.column_meaning_groups(spark, sample.folder).collect(),
        lambda row: row.name,
    )
    group_id_sets = [
        {
            terms.most_common_value(
                Counter(row.group_id for row in rows_by_name[name])
            )[0]
            for name in names
        }
        for names in synonyms
    ]
    assert [len(group_ids) for group_ids in group_id_sets] == [1] * len(synonyms)
    assert len(set.union(*group_id_sets)) == len(synonyms)


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_returns_exactly_one_row_per_resource_and_column(spark, request, name):
    data = request.getfixturevalue(name)
    expected_resources = [(key,) for key in terms.stored(data.tables)]
    expected_columns = [
        (d.path, cid) for d in terms.datasets(data.tables) for cid in d.cids
    ]
    for query in (learning.category_suggestions, learning.resource_topics):
        assert_rows(query(spark, data.folder).select("resource_id"), expected_resources)
    for query in (learning.column_type_suggestions, learning.column_meaning_groups):
        assert_rows(query(spark, data.folder).select("path", "cid"), expected_columns)
