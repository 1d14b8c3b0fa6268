"""Pre-load data quality reports on violations of the catalog's constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns
from portalyard.operators.catalog.columns import REQUIRED_COLUMN_FIELDS, shred_columns
from portalyard.operators.catalog.crawls import catalog_files, distinct_entries, entries
from portalyard.operators.catalog.envelopes import COLUMN_ARRAYS
from portalyard.operators.constraints import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
)
from portalyard.sources.scratch import materialize


def duplicate_keys(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``(relation, key_value, n)`` per duplicate domain, resource id and column key ``<id>:<field_number>``."""
    duplicate_domains = check_primary_key(listings, ["domain"]).selectExpr(
        "'domain' AS relation", "domain AS key_value", "n"
    )
    entry_counts = (
        distinct_entries(files, "resource_id", "n_columns")
        .dropna()
        .groupBy("resource_id", "n_columns")
        .count()
    )
    duplicate_resources = entry_counts.selectExpr(
        "*", "sum(count) OVER (PARTITION BY resource_id) AS n_entries"
    ).filter("n_entries > 1")
    # Field number 0 is a sentinel for the resource itself.
    duplicate_entry_keys = (
        duplicate_resources.selectExpr(
            "resource_id", "count", "explode(sequence(0, n_columns)) AS field_number"
        )
        .groupBy("resource_id", "field_number")
        .agg(*to_columns("sum(count) AS n"))
        .filter("n > 1")
        .selectExpr(
            "IF(field_number = 0, 'resource', 'column') AS relation",
            "concat_ws(':', resource_id, string(nullif(field_number, 0))) AS key_value",
            "n",
        )
    )
    return duplicate_domains.unionByName(duplicate_entry_keys)


def missing_parents(
    listings: DataFrame, resources: DataFrame, documents: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Return ``(check_name, missing_key, n_children)`` for each referenced portal or resource not in the catalog."""
    checks = {
        "resource_domain": (resources, listings, "domain"),
        "document_resource": (documents, resources, "resource_id"),
        "dataset_resource": (datasets, resources, "resource_id"),
    }
    orphans = (
        check_foreign_key(child_df, parent_df, [key]).selectExpr(
            f"'{name}' AS check_name", f"{key} AS missing_key", "n_children"
        )
        for name, (child_df, parent_df, key) in checks.items()
    )
    return reduce(DataFrame.unionByName, orphans)


def missing_values(files: DataFrame) -> DataFrame:
    """Return ``(relation, column_name, n_rows, n_null)`` for each required resource and column field."""
    entries_df = entries(
        catalog_files(files), "resource_id", "has_resource", *COLUMN_ARRAYS
    )
    # Only nullness matters, so replace the strings with flags to keep them out of the shuffle.
    presence_flags = materialize(
        entries_df.selectExpr(
            "path",
            "pos",
            "resource_id",
            "nullif(has_resource, false) AS resource",
            *(
                f"transform({array_col}, text -> IF(text IS NULL, NULL, true)) AS {array_col}"
                for array_col in COLUMN_ARRAYS
            ),
        ).distinct()
    )
    resource_nulls = check_not_null(
        presence_flags, ["resource_id", "resource"]
    ).selectExpr("'resource' AS relation", "*")
    column_nulls = check_not_null(
        shred_columns(presence_flags), REQUIRED_COLUMN_FIELDS
    ).selectExpr("'column' AS relation", "*")
    return resource_nulls.unionByName(column_nulls)
