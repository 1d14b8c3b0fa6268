"""Plans for discovering relationships between datasets, intersecting them, and normalizing them into fragments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from portalyard.jobs import normalize
from portalyard.jobs.datasets import clean_datasets, write_series
from portalyard.operators.datasets import (
    areas,
    cleaning,
    combining,
    dependencies,
    editions,
    linkage,
    places,
    relations,
    repairs,
)
from portalyard.operators.datasets.fragments import SHARED_FRAGMENTS
from portalyard.sources.inputs import read_input
from portalyard.sources.scratch import new_scratch_folder

_PARCEL_ID_LABEL = "parcel id"


def _read_dataset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dataset_records")


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one- and two-column candidate keys among the first ten columns of each dataset."""
    return dependencies.candidate_keys(_read_dataset_records(spark, data_dir))


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that determine other columns, exactly or but for one row in a hundred."""
    return dependencies.functional_dependencies(_read_dataset_records(spark, data_dir))


def column_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns on which two datasets from the same portal can be intersected."""
    return relations.column_overlap(_read_dataset_records(spark, data_dir))


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifier columns whose values largely overlap, within or across portals."""
    return relations.key_overlap(_read_dataset_records(spark, data_dir))


def inclusion_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the foreign keys between the datasets of each portal."""
    return relations.inclusion_dependencies(_read_dataset_records(spark, data_dir))


def repaired_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the most likely parent key for each row with an orphaned foreign key."""
    return repairs.propose_key_repairs(_read_dataset_records(spark, data_dir))


def repaired_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrected values for empty or misspelled cells that violate a dependency between two columns."""
    return cleaning.propose_cell_repairs(_read_dataset_records(spark, data_dir))


def cleaned_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all downloaded records with safe cell and key repairs applied, ready for normalization."""
    return clean_datasets(
        _read_dataset_records(spark, data_dir), new_scratch_folder(spark, "cleaned")
    ).read("records")


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added, removed or changed between editions of each file, matched on an inferred key."""
    return editions.edition_changes(read_input(spark, data_dir, "dataset_editions"))


def edition_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every row in each republished file, with the editions each version was valid in."""
    return editions.row_history(read_input(spark, data_dir, "dataset_editions"))


def nearby_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row with coordinates, count the rows of other datasets within 1 km and find the nearest one."""
    return places.find_nearby_rows(
        _read_dataset_records(spark, data_dir), radius_m=1000
    )


def dataset_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's geographic footprint and count the rows of other datasets inside it."""
    return areas.dataset_footprints(_read_dataset_records(spark, data_dir))


def joinable_dataset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group datasets into the connected components of the foreign key graph."""
    return relations.joinable_groups(
        relations.build_join_graph(_read_dataset_records(spark, data_dir))
    )


def join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest join path from each portal's largest dataset to every reachable dataset."""
    return relations.shortest_join_paths(
        relations.build_join_graph(_read_dataset_records(spark, data_dir))
    )


def duplicate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that were published more than once with the same content."""
    return combining.duplicate_datasets(_read_dataset_records(spark, data_dir))


def dataset_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the editions of each table and deduplicate the rows."""
    return write_series(
        _read_dataset_records(spark, data_dir), new_scratch_folder(spark, "series")
    ).read("series")


def dataset_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels that appear in multiple datasets of a portal, with the datasets that contain them."""
    return combining.dataset_intersection(
        _read_dataset_records(spark, data_dir), _PARCEL_ID_LABEL
    ).withColumnRenamed("id", "parcel_id")


def dataset_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each case row that references a parcel with the matching row from one of the portal's registers."""
    return combining.dataset_enrich(
        _read_dataset_records(spark, data_dir), _PARCEL_ID_LABEL
    ).withColumnRenamed("id", "parcel_id")


def normalized_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each dataset into a lookup table of repeated attributes and a narrower base table. Return the lookups."""
    return normalize.write_fragments(
        _read_dataset_records(spark, data_dir), new_scratch_folder(spark, "fragments")
    ).read("lookups")


def shared_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clean lookup tables of districts, classes and companies by majority vote across a portal's datasets."""
    store = normalize.write_shared_fragments(
        _read_dataset_records(spark, data_dir), new_scratch_folder(spark, "fragments")
    )
    return reduce(DataFrame.union, map(store.read, SHARED_FRAGMENTS))


def portal_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losslessly decompose each portal's datasets into shared tables. Return the tables with their keys."""
    return normalize.normalize_portals(
        _read_dataset_records(spark, data_dir), new_scratch_folder(spark, "normalized")
    ).read("tables")


def record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records that refer to the same company or address, tolerating misspellings and format differences."""
    return linkage.link_records(_read_dataset_records(spark, data_dir))
