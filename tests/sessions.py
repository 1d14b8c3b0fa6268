"""Context managers that temporarily override the configuration of the test Spark session."""

from contextlib import contextmanager

import pytest


@contextmanager
def with_settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def with_strategies_for_huge_tables(spark):
    """Force the large-table code paths on small tables, and use a session time zone with a non-whole-hour offset."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with pytest.MonkeyPatch.context() as patch, with_settings(spark, settings):
        patch.setattr("portalyard.operators.joins.ROWS_PER_SALT", 3)
        patch.setattr("portalyard.operators.joins._MAX_LISTED_VALUES", 2)
        patch.setattr("portalyard.operators.overlap.SMALL_SCOPE_SETS", 3)
        patch.setattr("portalyard.sources.store.BUCKET_BYTES", 2000)
        yield
