"""Feature extraction for classifying resources and dataset columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.cells import value_shape_code
from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.functions.text import tokens
from portalyard.operators.catalog.envelopes import with_members
from portalyard.operators.datasets.declared import declared_columns
from portalyard.operators.datasets.records import explode_field_values, split_records
from portalyard.operators.learning.bayes import assign_fold

_RESOURCE_TEXT_FIELDS = (
    "name, description, columns_name, slice(columns_description, 1, n_columns)"
)


def tokenize_resources(resources: DataFrame, *members: str) -> DataFrame:
    """Tokenize each resource's name, description and columns into ``words``, and extract any extra ``members``."""
    text_fields = (
        "name",
        "description",
        "n_columns",
        "columns_name",
        "columns_description",
    )
    with_text = with_members(resources, *text_fields, *members).selectExpr(
        "*", f"concat_ws(' ', {_RESOURCE_TEXT_FIELDS}) AS text"
    )
    return with_column_evaluated_once(with_text, "words", tokens("text"))


def category_examples(resources: DataFrame) -> DataFrame:
    """Build one example per resource, with its first category as the label and its text and tag tokens as features."""
    tag_tokens = tokens("concat_ws(' ', domain_tags)")
    return tokenize_resources(resources, "categories", "domain_tags").selectExpr(
        "resource_id",
        "get(categories, 0) AS label",
        f"array_union(words, {tag_tokens}) AS features",
        f"{assign_fold('resource_id')} AS fold",
    )


def column_value_features(records: DataFrame) -> DataFrame:
    """Return ``(path, cid, shape, value_features)``, describing each column's value format, length and cardinality."""
    shape_stats = (
        explode_field_values(split_records(records))
        .filter("value IS NOT NULL")
        .groupBy(*to_columns("path", "cid", f"{value_shape_code('value')} AS shape"))
        .agg(
            *to_columns(
                "count(*) AS n",
                "least(approx_count_distinct(value, 0.1), count(*)) AS n_distinct",
                "sum(octet_length(value)) AS n_bytes",
                "count_if(startswith(value, '0') AND value != '0') AS n_zero_led",
            )
        )
    )
    column_stats = shape_stats.groupBy("path", "cid").agg(
        *to_columns(
            "min_by(shape, struct(-n, shape)) AS shape",
            "max(n) >= 0.95 * sum(n) AS is_uniform",
            "int(2 * log2(sum(n_bytes) / sum(n))) AS length_class",
            "least(int(3 * sum(n_distinct) / sum(n)), 2) AS variety",
            "sum(n_zero_led) >= 0.05 * sum(n) AS is_zero_led",
        )
    )
    stat_names = ("is_uniform", "length_class", "variety", "is_zero_led")
    features = (
        f"concat_ws(':', '{stat}', string(shape), string({stat}))"
        for stat in stat_names
    )
    combined_feature = f"concat_ws(':', 'look', string(shape), {', '.join(f'string({stat})' for stat in stat_names)})"
    return column_stats.selectExpr(
        "path",
        "cid",
        "shape",
        f"array({combined_feature}, {', '.join(features)}) AS value_features",
    )


def name_features(name: str) -> str:
    """Return a SQL expression for column name features: the full name, its tokens and its last token.

    The last token is a separate feature because it often indicates the kind of data the column holds.
    """
    name_tokens = f"filter({tokens(name)}, _word -> NOT _word RLIKE '^[0-9]+$')"
    derived_features = f"array(concat('name:', array_join({name_tokens}, ' ')), concat_ws(':', 'last', try_element_at({name_tokens}, -1)))"
    return f"array_union({derived_features}, {name_tokens})"


def column_type_examples(records: DataFrame, resources: DataFrame) -> DataFrame:
    """Build one example per dataset column, labelled with its declared type. A resource's columns share one fold."""
    columns = declared_columns(records, resources).join(
        column_value_features(records), ["path", "cid"], "left"
    )
    return columns.selectExpr(
        "path",
        "cid",
        "replace(lower(declared_type), '_', ' ') AS label",
        f"concat(coalesce(value_features, array('look:none')), {name_features('name')}) AS features",
        f"{assign_fold('resource_id')} AS fold",
    )
