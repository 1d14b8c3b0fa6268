"""Classification and clustering queries over the catalog and datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portalyard.jobs.models import train_categories, train_column_types
from portalyard.operators.learning import meanings, topics
from portalyard.sources.inputs import read_input, repartition_small_scan
from portalyard.sources.scratch import new_scratch_folder


def _read_stored_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_input(spark, data_dir, "stored_resources"), "resource_id"
    )


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each resource's category, with its own label held out from training."""
    return train_categories(
        _read_stored_resources(spark, data_dir), new_scratch_folder(spark, "model")
    ).read("suggestions")


def column_type_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each dataset column's catalog type, with all of its resource's declared types held out from training."""
    records = read_input(spark, data_dir, "dataset_records")
    store = train_column_types(
        records,
        _read_stored_resources(spark, data_dir),
        new_scratch_folder(spark, "model"),
    )
    suggestions = store.read("suggestions")
    return suggestions.selectExpr(
        "path", "cid", "label AS declared_type", "predicted AS predicted_type"
    )


def resource_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resources across all portals into topics, each labelled with its representative terms."""
    return topics.resource_topics(_read_stored_resources(spark, data_dir))


def column_meaning_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dataset columns across all portals by semantic similarity."""
    return meanings.column_meaning_groups(
        read_input(spark, data_dir, "dataset_records"),
        _read_stored_resources(spark, data_dir),
    )
