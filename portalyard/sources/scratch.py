"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from portalyard.session import held_settings

_RUN_FOLDER_NAME = f"portalyard-{uuid.uuid4().hex}"
_SCRATCH_SCOPE_KEY = "portalyard.scratch.scope"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="portalyard-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def get_run_folder(spark: SparkSession) -> str:
    """The folder under ``spark.checkpoint.dir`` that holds all scratch data of this process.

    It is of no use once the process has ended. Only a local session may leave the setting out; it then gets a
    temporary folder, which is removed at exit.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/{_RUN_FOLDER_NAME}"
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_folder()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this thread's :func:`scratch_scope`, if any, or else under :func:`get_run_folder`."""
    run_folder = get_run_folder(spark)
    return f"{spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY) or run_folder}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder for a ``with`` block and the actions it runs concurrently, and delete it on exit."""
    sc = spark.sparkContext
    folder = new_scratch_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read them back, computing them once and truncating their lineage."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but Spark deletes the shuffle files once the write ends. Use after a large shuffle."""
    with held_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        return materialize(rows)
