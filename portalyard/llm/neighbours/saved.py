"""Persist a vector index so that it can be built once, then searched and updated by later jobs.

Postings are partitioned by list, so a search reads only the partitions that its queries probe, and an update writes
only those that change.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from portalyard.llm.neighbours import (
    VectorIndex,
    filter_postings,
    recalibrate_index,
    upsert_vectors,
)
from portalyard.llm.neighbours.graph import CentroidGraph
from portalyard.sources.store import MAX_PARTS, Store

_TARGET_FILE_BYTES = 256 << 20


def save_index(index: VectorIndex, location: str) -> Store:
    """Publish an index at ``location``. Any existing index stays searchable until the new one is committed."""
    store = Store(index.postings.sparkSession, location)
    return _publish(store, index, np.full(len(index.sizes), store.version + 1))


def update_index(
    location: str, updates_df: DataFrame, recall: float | None = None, k: int = 10
) -> Store:
    """Insert, replace and delete vectors in a saved index; see :func:`~portalyard.llm.neighbours.upsert_vectors`.

    If ``recall`` is given, the pruning ratio is then recalibrated for the ``k`` nearest neighbours. An interrupted
    update leaves the index unchanged, and repeating an update does not change search results. Once the lists span more
    than ``MAX_PARTS`` versions, they are all rewritten as one version.
    """
    store = Store(updates_df.sparkSession, location)
    index, is_rebuilt = upsert_vectors(_load_index(store), updates_df)
    list_versions = np.where(
        is_rebuilt, store.version + 1, _read_lists(store)["version"].to_numpy()
    )
    if len(np.unique(list_versions)) > MAX_PARTS:
        list_versions[:] = store.version + 1
    return _publish(
        store,
        index if recall is None else recalibrate_index(index, k, recall),
        list_versions,
    )


def open_index(spark: SparkSession, location: str) -> VectorIndex:
    """Open the latest index at ``location``. Only the centroids are loaded; the training sample bounds their size."""
    return _load_index(Store(spark, location))


def _publish(store: Store, index: VectorIndex, list_versions: np.ndarray) -> Store:
    """Write the lists marked with the store's next version in ``list_versions`` and commit. Others stay in place."""
    centroids = index.graph.centroids
    version = store.version + 1
    folders = store.properties.get("spare_folders", {})
    active_labels = set(map(_postings_usage_label, list_versions))
    store.properties["spare_folders"] = {
        label: folder for label, folder in folders.items() if label in active_labels
    }
    if version in list_versions:
        blocks_per_file = (
            _TARGET_FILE_BYTES // (8 * centroids.shape[1] * index.block_vectors) + 1
        )
        changed_df = filter_postings(index.postings, list_versions == version)
        repartitioned_df = changed_df.repartition(
            "list", (changed_df.block / blocks_per_file).cast("int")
        )
        repartitioned_df.write.partitionBy("list").parquet(
            store.spare_folder("_tables", _postings_usage_label(version))
        )

    list_metadata = {
        "list": range(len(centroids)),
        "centroid": list(centroids),
        "size": index.sizes,
        "home": index.home_sizes,
    }
    store.replace_all(
        lists=store.spark.createDataFrame(
            pa.table(list_metadata | {"version": list_versions})
        ),
        copies=index.copies,
    )
    store.properties["vector_index"] = {
        "schema": index.postings.schema.toDDL(),
        "block_vectors": index.block_vectors,
        # Store ratios as strings because JSON cannot represent infinity.
        "ratio": str(index.ratio),
        "recall": index.recall,
        "boundary_ratio": str(index.boundary_ratio),
        "replicas": index.replicas,
    }
    store.commit()
    return store


def _load_index(store: Store) -> VectorIndex:
    if not (index_metadata := store.properties.get("vector_index")):
        raise ValueError(f"There is no vector index in {store.root}.")
    list_metadata = _read_lists(store)
    list_versions = list_metadata["version"].to_numpy()

    def read_postings(version: int) -> DataFrame:
        folder = f"{store.root}/{store.properties['spare_folders'][_postings_usage_label(version)]}"
        return filter_postings(
            store.spark.read.schema(index_metadata["schema"]).parquet(folder),
            list_versions == version,
        )

    return VectorIndex(
        CentroidGraph(np.stack(list_metadata["centroid"].to_numpy())),
        reduce(DataFrame.unionByName, map(read_postings, np.unique(list_versions))),
        store.read("copies"),
        list_metadata["size"].to_numpy(),
        list_metadata["home"].to_numpy(),
        index_metadata["block_vectors"],
        float(index_metadata["ratio"]),
        index_metadata["recall"],
        float(index_metadata["boundary_ratio"]),
        index_metadata["replicas"],
    )


def _read_lists(store: Store) -> pa.Table:
    return store.read("lists").toArrow().sort_by("list")


def _postings_usage_label(version: int) -> str:
    return f"postings of version {version}"
