"""Flat views and reports over a resource table of ``(resource_id, domain, envelope)``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns, length_of
from portalyard.functions.times import parse_iso_timestamp
from portalyard.operators.catalog.envelopes import (
    DETAIL_FIELDS,
    TIMESTAMP_FIELDS,
    VIEW_COUNTERS,
    member_columns,
    parsed_envelope,
    with_members,
)

_SUBTREES = ("metadata", "classification", "owner", "creator", "resource")
_CATEGORY_SALTS = 4096


def _with_subtrees(df: DataFrame, *names: str) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in names)
    return df.selectExpr("*", f"inline(array(from_json(envelope, '{schema}')))")


def shred_resources(resources: DataFrame) -> DataFrame:
    """Replace ``envelope`` with its five top-level subtrees as JSON string columns."""
    return _with_subtrees(resources, *_SUBTREES).drop("envelope")


def shred_envelopes(entries: DataFrame) -> DataFrame:
    """Add ``name``, ``permalink`` and ``metadata`` (a JSON string). Keep ``envelope`` because the views read it."""
    return _with_subtrees(with_members(entries, "name", "permalink"), "metadata")


@dataclass(frozen=True)
class FlatView:
    """A view that extracts envelope ``members``, filters on ``condition`` and applies ``selections`` in order.

    The same definition can be called on a resource DataFrame or rendered as SQL for a view in a namespace.
    """

    members: Sequence[str]
    condition: str
    selections: Sequence[Sequence[str]]

    def __call__(self, resources: DataFrame) -> DataFrame:
        df = with_members(
            resources.select("resource_id", "domain", "envelope"), *self.members
        ).filter(self.condition)
        for selection in self.selections:
            df = df.selectExpr(*selection)
        return df

    def as_sql(self, table: str) -> str:
        """Render the view as a SQL query over the given resource table."""
        parsed = f"SELECT resource_id, domain, explode(array({parsed_envelope(self.members)})) AS _parsed FROM {table}"
        unpacked = f"SELECT resource_id, domain, {', '.join(member_columns(self.members))} FROM ({parsed})"
        query = f"SELECT * FROM ({unpacked}) WHERE {self.condition}"
        for selection in self.selections:
            query = f"SELECT {', '.join(selection)} FROM ({query})"
        return query


def _exploded_array_view(array_col: str, element_col: str) -> FlatView:
    explode_exprs = [
        "resource_id",
        f"posexplode({array_col}) AS (ordinal, {element_col})",
    ]
    return FlatView(
        [array_col],
        "true",
        [
            explode_exprs,
            ["resource_id", f"smallint(ordinal) AS {element_col}_ordinal", element_col],
        ],
    )


# Commonly used fields and the four timestamps, for envelopes that have a ``resource`` object.
resource_details = FlatView(
    ["has_resource", "permalink", *DETAIL_FIELDS, *TIMESTAMP_FIELDS],
    "has_resource",
    [
        [
            "domain",
            "resource_id",
            "permalink",
            *DETAIL_FIELDS,
            *(f"{parse_iso_timestamp(field)} AS {field}" for field in TIMESTAMP_FIELDS),
        ]
    ],
)

# Page view counters and last update timestamp, for resources that report page views.
resource_page_views = FlatView(
    ["has_page_views", "updated_at", *VIEW_COUNTERS],
    "has_page_views",
    [
        [
            "domain",
            "resource_id",
            f"{parse_iso_timestamp('updated_at')} AS updated_at",
            *VIEW_COUNTERS,
        ]
    ],
)

# One row per resource category or tag, with a zero-based ordinal.
resource_categories = _exploded_array_view("categories", "category")
resource_tags = _exploded_array_view("domain_tags", "domain_tag")

FLAT_VIEWS = {
    "resource_details": resource_details,
    "resource_page_views": resource_page_views,
    "resource_categories": resource_categories,
    "resource_tags": resource_tags,
}


def category_tag_report(
    details: DataFrame, page_views: DataFrame, categories: DataFrame, tags: DataFrame
) -> DataFrame:
    """Aggregate counts, page views and data freshness by category and tag, from the four :data:`FLAT_VIEWS`.

    A resource counts once per (category, tag) pair. Resources without categories or tags are grouped under null.
    """
    joined = (
        details.select("resource_id", "domain", "type", "data_updated_at")
        .join(
            page_views.select("resource_id", "page_views_total"), "resource_id", "left"
        )
        .join(
            categories.select("resource_id", "category")
            .repartition("resource_id")
            .distinct(),
            "resource_id",
            "left",
        )
        .join(
            tags.select("resource_id", "domain_tag")
            .repartition("resource_id")
            .distinct(),
            "resource_id",
            "left",
        )
    )
    return joined.groupBy("category", "domain_tag").agg(
        *to_columns(
            "count(*) AS n_resources",
            "count_if(type = 'dataset') AS n_datasets",
            "count(DISTINCT domain) AS n_domains",
            "coalesce(sum(page_views_total), 0) AS total_views",
            "max(data_updated_at) AS last_data_update",
        )
    )


def portal_overview(resources: DataFrame) -> DataFrame:
    """Summarize each portal's resource counts, column description coverage, page views and latest update."""
    n_described_expr = length_of(
        "filter(slice(columns_description, 1, n_columns), text -> trim(text) != '')"
    )
    return (
        with_members(
            resources,
            "n_columns",
            "columns_description",
            "page_views_total",
            "updated_at",
        )
        .groupBy("domain")
        .agg(
            *to_columns(
                "count(*) AS n_resources",
                "count_if(n_columns > 0) AS n_tabular",
                "sum(n_columns) AS n_columns",
                f"sum({n_described_expr}) AS n_described",
                "coalesce(sum(page_views_total), 0) AS total_views",
                f"max({parse_iso_timestamp('updated_at')}) AS last_updated_at",
            )
        )
    )


def top_resources(resources: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` resources per category by last month's views, with their share of the category's views.

    Each category is first ranked and summed within salted buckets, so the envelopes are parsed once and the final
    ranking processes a bounded number of rows.
    """
    salted = (
        with_members(resources, "name", "categories", "page_views_last_month")
        .selectExpr(
            "explode(array_distinct(categories)) AS category",
            "resource_id",
            "domain",
            "name",
            "page_views_last_month AS views",
            f"pmod(xxhash64(resource_id), {_CATEGORY_SALTS}) AS piece",
        )
        .dropna(subset=["category", "views"])
    )
    top_per_bucket = salted.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY category, piece ORDER BY views DESC, resource_id) AS piece_rank",
        "sum(views) OVER (PARTITION BY category, piece) AS piece_views",
    ).filter(f"piece_rank <= {n:d}")
    return top_per_bucket.selectExpr(
        "category",
        "row_number() OVER (PARTITION BY category ORDER BY views DESC, resource_id) AS rank",
        "resource_id",
        "domain",
        "name",
        "views",
        "try_divide(views, sum(IF(piece_rank = 1, piece_views, 0)) OVER (PARTITION BY category)) AS share",
    ).filter(f"rank <= {n:d}")
