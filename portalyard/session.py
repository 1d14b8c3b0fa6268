"""Spark session setup and execution helpers."""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8

# Maps each overridden (session, config key) to its reference count and its value before the first override.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_active_overrides_lock = threading.Lock()

# Performance tuning only. Results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled records are exploded into cells and tokens, so even a small partition is a fair amount of work.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A task holds a block or sketch for each of many small files, so the sort-based fallback at 128 groups is too early.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Push down IN lists of search terms or keys as individual values, so that they can skip Parquet pages.
    "spark.sql.parquet.pushdown.inFilterThreshold": "500",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_SETTINGS`. If omitted, ``master`` comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("portalyard").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def held_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings for the duration of a ``with`` block.

    Blocks in different threads may overlap if they set the same value; the last to exit restores the original.
    """
    with _active_overrides_lock:
        for name, value in settings.items():
            ref_count, original_value = _active_overrides.get((spark, name)) or (
                0,
                spark.conf.get(name),
            )
            _active_overrides[spark, name] = ref_count + 1, original_value
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _active_overrides_lock:
            for name in settings:
                ref_count, original_value = _active_overrides.pop((spark, name))
                if ref_count > 1:
                    _active_overrides[spark, name] = ref_count - 1, original_value
                else:
                    spark.conf.set(name, original_value)


def limit_arrow_batch_size(spark: SparkSession, n_bytes: int) -> None:
    """Cap the session's Arrow batches sent to Python at about ``n_bytes``. An existing lower limit is kept.

    Spark reads the setting at execution time, not when the plan is built, so it cannot be restored for a lazy result.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > n_bytes:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", n_bytes)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks in one do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
