"""Group semantically equivalent dataset columns, even when their names differ and they share no values.

Publishers name columns inconsistently but describe them in similar terms. Each column name therefore gets a
*definition*, the phrases that recur in its catalog descriptions, and names with similar definitions form a group. A
column whose name is uninformative, or whose values contradict its name, is classified by its value features.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.functions.text import normalize_words, tokens
from portalyard.operators.catalog.columns import catalog_columns
from portalyard.operators.datasets.records import (
    ERROR_BODY_HEADER,
    explode_columns,
    discover_datasets,
)
from portalyard.operators.graph import find_component_roots
from portalyard.operators.joins import join_lookup, join_salted
from portalyard.operators.learning.features import column_value_features, name_features
from portalyard.operators.overlap import overlap_join
from portalyard.session import run_concurrently
from portalyard.sources.scratch import materialize

# A defining phrase found in one description of a name must appear in another with at least this probability.
MIN_RECURRENCE = 0.7
MIN_DEFINITION_JACCARD = 0.6

# A definition supported by fewer descriptions may just reflect one publisher's wording.
MIN_DESCRIPTIONS = 4

# A column's values contradict its name if less than this fraction of the group's columns have the same value shape.
MIN_SHAPE_SHARE = 0.02
MIN_CONFIDENCE = 0.6

# Strip any numeric suffix, which only disambiguates duplicate names.
_NORMALIZED_NAME = (
    f"regexp_replace({normalize_words('name')}, ' [0-9]+$', '') AS plain_name"
)


def name_definitions(resources: DataFrame) -> DataFrame:
    """Return ``(plain_name, n_descriptions, phrases)`` with the defining bigrams in most of a name's descriptions."""
    bigrams_expr = (
        "transform(words, (word, at) -> concat_ws(' ', get(words, at - 1), word))"
    )
    # Add the empty phrase to every description, so its count is the number of descriptions.
    counts = materialize(
        with_column_evaluated_once(
            catalog_columns(resources), "words", tokens("description")
        )
        .filter("size(words) > 0")
        .selectExpr(
            _NORMALIZED_NAME, f"array_union({bigrams_expr}, array('')) AS phrases"
        )
        .selectExpr("plain_name", "explode_outer(phrases) AS phrase")
        .groupBy("plain_name", "phrase")
        .agg(*to_columns("count(*) AS n"))
    )
    totals = counts.filter("phrase = '' AND plain_name != ''").selectExpr(
        "plain_name", "n AS n_descriptions"
    )
    phrase_stats = join_lookup(
        counts.filter("phrase != ''"), totals, ["plain_name"], spread_by=["phrase"]
    )
    recurrence_expr = (
        "try_divide(sum(n * (n - 1D)), sum(n * (n_descriptions - 1D))) AS recurrence"
    )
    defining_phrases = (
        phrase_stats.groupBy("phrase")
        .agg(*to_columns(recurrence_expr))
        .filter(f"recurrence >= {MIN_RECURRENCE}")
    )
    majority_phrases = join_salted(
        phrase_stats.filter("2 * n > n_descriptions"),
        defining_phrases,
        ["phrase"],
        "semi",
        spread_by=["plain_name"],
    )
    return majority_phrases.groupBy("plain_name", "n_descriptions").agg(
        *to_columns("sort_array(collect_list(phrase)) AS phrases")
    )


def name_meanings(resources: DataFrame) -> DataFrame:
    """Return ``(plain_name, meaning)``, where names with identical or similar definitions share a ``meaning``."""
    definitions = materialize(
        name_definitions(resources).selectExpr("*", "md5(to_json(phrases)) AS set_id")
    )
    distinct_definitions = definitions.select("set_id", "phrases").distinct()
    set_members = distinct_definitions.selectExpr(
        "set_id",
        "size(phrases) AS size",
        f"ceil({MIN_DEFINITION_JACCARD} * size(phrases)) AS needed",
        "true AS is_target",
        "1 AS weight",
        "explode(phrases) AS phrase",
    )
    overlaps = overlap_join(set_members, ["phrase"])
    similar_pairs = overlaps.filter(
        f"n_shared >= {MIN_DEFINITION_JACCARD} * (probe_size + target_size - n_shared)"
    )
    components = find_component_roots(
        similar_pairs.select("probe", "target")
    ).withColumnRenamed("node", "set_id")
    with_components = join_salted(
        definitions, components, ["set_id"], "left", spread_by=["plain_name"]
    )
    meanings = materialize(
        with_components.selectExpr(
            "plain_name", "n_descriptions", "coalesce(component, set_id) AS meaning"
        )
    )
    supported_meanings = (
        meanings.groupBy("meaning")
        .agg(*to_columns("sum(n_descriptions) AS n"))
        .filter(f"n >= {MIN_DESCRIPTIONS}")
    )
    return join_salted(
        meanings, supported_meanings, ["meaning"], "semi", spread_by=["plain_name"]
    ).drop("n_descriptions")


def _described_columns(records: DataFrame) -> DataFrame:
    columns = explode_columns(discover_datasets(records)).selectExpr(
        "path", "cid", "portal", "name", _NORMALIZED_NAME
    )
    return materialize(
        columns.join(column_value_features(records), ["path", "cid"], "left")
    )


def _label_by_name(columns: DataFrame, meanings: DataFrame) -> DataFrame:
    """Add ``features`` and a ``label``: the meaning of the column's name, or null if its values contradict it."""
    with_meanings = materialize(
        join_salted(columns, meanings, ["plain_name"], "left", spread_by=["path"])
    )
    meaning_window = "OVER (PARTITION BY meaning)"
    shape_counts = (
        with_meanings.dropna(subset=["meaning", "shape"])
        .groupBy("meaning", "shape")
        .count()
    )
    shape_stats = shape_counts.selectExpr(
        "*",
        f"sum(count) {meaning_window} AS n_columns",
        f"max(count) {meaning_window} AS n_usual",
    )
    # Groups with no majority shape, such as free text, have no outliers.
    outlier_shapes = shape_stats.filter(
        f"count < {MIN_SHAPE_SHARE} * n_columns AND 2 * n_usual > n_columns"
    )
    contradictions = outlier_shapes.selectExpr(
        "meaning", "shape", "true AS is_contradicted"
    )
    return join_salted(
        with_meanings, contradictions, ["meaning", "shape"], "left", spread_by=["path"]
    ).selectExpr(
        *columns.columns,
        "IF(is_contradicted, NULL, meaning) AS label",
        f"concat(value_features, IF(is_contradicted, array(), {name_features('name')})) AS features",
    )


def _predict_labels(examples: DataFrame) -> DataFrame:
    """Return ``(path, cid, predicted, confidence)`` for unlabelled columns, using a weighted vote of their features.

    Each feature votes only for the majority label of the labelled columns that have it, if there is one. A column
    therefore has at most one candidate per feature, regardless of the total number of labels.
    """
    features = examples.selectExpr(
        "path", "cid", "label", "explode(features) AS feature"
    )
    rules = (
        features.filter("label IS NOT NULL")
        .groupBy("feature", "label")
        .count()
        .groupBy("feature")
        .agg(
            *to_columns(
                "max_by(label, count) AS predicted",
                "max(count) / (sum(count) - max(count) + 1) AS odds",
            )
        )
        .filter("odds > 1")
    )
    votes = join_lookup(
        features.filter("label IS NULL"),
        materialize(rules),
        ["feature"],
        spread_by=["path", "cid"],
    )
    # Integer scores make the sum order-independent. The extra 1000 in the denominator accounts for an unseen label.
    scores = votes.groupBy("path", "cid", "predicted").agg(
        *to_columns("sum(bigint(1000 * ln(odds))) AS score")
    )
    return scores.groupBy("path", "cid").agg(
        *to_columns(
            "max_by(predicted, score) AS predicted",
            "max(score) / (sum(score) + 1000) AS confidence",
        )
    )


def _label_by_values(examples: DataFrame) -> DataFrame:
    """Add ``group_id`` and ``evidence``, classifying unlabelled columns with rules learned from the labelled ones."""
    predictions = _predict_labels(examples.filter(f"NOT name <=> {ERROR_BODY_HEADER}"))
    evidence_expr = """CASE
        WHEN label IS NOT NULL THEN 'description'
        WHEN predicted IS NOT NULL THEN 'values'
        WHEN plain_name != '' THEN 'name'
        ELSE 'none'
    END"""
    fallback_group_id = (
        "md5(IF(plain_name = '', concat(path, '/', string(cid)), plain_name))"
    )
    with_predictions = examples.join(
        predictions.filter(f"confidence >= {MIN_CONFIDENCE}"), ["path", "cid"], "left"
    )
    return with_predictions.selectExpr(
        "*",
        f"coalesce(label, predicted, {fallback_group_id}) AS group_id",
        f"{evidence_expr} AS evidence",
    )


def column_meaning_groups(records: DataFrame, resources: DataFrame) -> DataFrame:
    """Return each dataset column with its group, the group's most common name and counts, and the ``evidence`` used.

    ``evidence`` is ``description``, ``values``, ``name`` (grouped by normalized name only) or ``none`` (a singleton).
    """
    columns, meanings = run_concurrently(
        records.sparkSession,
        partial(_described_columns, records),
        partial(name_meanings, resources),
    )
    grouped_columns = materialize(
        _label_by_values(materialize(_label_by_name(columns, meanings)))
    )
    # Use grouping sets to count each group's columns by name and by portal in a single pass.
    grouping_sets = [("group_id", "plain_name"), ("group_id", "portal")]
    counts = grouped_columns.groupingSets(
        grouping_sets, "group_id", "plain_name", "portal"
    ).count()
    group_stats = counts.groupBy("group_id").agg(
        *to_columns(
            "min_by(plain_name, struct(-count, plain_name)) FILTER (WHERE portal IS NULL) AS group_name",
            "sum(count) FILTER (WHERE portal IS NULL) AS n_columns",
            "count(plain_name) AS n_names",
            "count(portal) AS n_portals",
        )
    )
    return join_salted(
        grouped_columns, group_stats, ["group_id"], spread_by=["path"]
    ).select(
        "path",
        "cid",
        "name",
        "group_id",
        "group_name",
        "evidence",
        "n_columns",
        "n_names",
        "n_portals",
    )
