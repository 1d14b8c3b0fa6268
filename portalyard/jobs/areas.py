"""Compute the geographic footprints of datasets and spatially join their rows to polygons from other datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.operators.datasets.areas import (
    area_cells,
    dataset_footprints,
    rows_in_areas,
)
from portalyard.sources.scratch import materialize
from portalyard.sources.store import Store


def write_areas(records: DataFrame, out: str) -> Store:
    """Write the ``footprints`` and ``rows_in_areas`` tables. Unparseable polygons go to ``quarantine``."""
    store = Store(records.sparkSession, out)
    areas = materialize(area_cells(records))
    store.replace_all(
        footprints=dataset_footprints(records),
        rows_in_areas=rows_in_areas(records, areas.filter("is_readable")),
        quarantine=areas.filter("NOT is_readable").drop("is_readable"),
    )
    store.commit()
    return store
