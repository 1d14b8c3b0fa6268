"""Queries that load, validate and back up tables built from the portal list and crawled catalog files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portalyard.functions.paths import checksum
from portalyard.functions.sql import to_columns
from portalyard.jobs import (
    archive,
    backup,
    catalog,
    harvest,
    ingest,
    json_inventory,
    load,
    merge,
)
from portalyard.operators.catalog import (
    blobs,
    columns,
    crawls,
    integrity,
    json_paths,
    listings,
    resources,
)
from portalyard.operators.catalog.envelopes import COLUMN_ARRAYS, with_members
from portalyard.operators.datasets.records import discover_datasets
from portalyard.operators.search.lookup import match
from portalyard.sources.inputs import input_path, read_input, repartition_small_scan
from portalyard.sources.namespace import (
    register_external_table,
    create_namespace,
    qualified_table_name,
    generate_unique_namespace,
)
from portalyard.sources.scratch import new_scratch_folder
from portalyard.sources.store import Store

CATALOG_SERVICE = "https://catalog.example/api/catalog/v1"


def _read_crawl_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "crawl_files")


def _read_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.current_files(_read_crawl_files(spark, data_dir))


def read_domain_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every portal listing with its reported resource count."""
    return listings.read_domain_list(read_input(spark, data_dir, "domain_lists"))


def catalog_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with one catalog download request per portal that has resources."""
    responses = read_input(spark, data_dir, "domain_lists")
    store = harvest.write_catalog_manifest(
        responses, CATALOG_SERVICE, new_scratch_folder(spark, "manifest")
    )
    return store.read("manifest")


def domain_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed portal's catalog file from the latest crawl, with its checksum."""
    payloads = listings.domain_payloads(
        read_domain_list(spark, data_dir), _read_current_files(spark, data_dir)
    )
    return blobs.blob_checksums(payloads).drop("blob")


def valid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each catalog file in each crawl is valid JSON, to identify portals that fail repeatedly."""
    validated_files = crawls.with_json_validity(
        crawls.catalog_files(_read_crawl_files(spark, data_dir))
    )
    return validated_files.select("path", "crawl_no", "is_valid").distinct()


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct portal domains referenced by entries in any crawl."""
    return crawls.distinct_domains(
        crawls.entries(
            crawls.catalog_files(_read_crawl_files(spark, data_dir)), "domain"
        )
    )


def shred_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest crawl into a resource table with full envelopes, usable by all views and searches."""
    entries = crawls.entries(
        crawls.catalog_files(_read_current_files(spark, data_dir)),
        "envelope",
        "resource_id",
        "domain",
    )
    parsed_resources = resources.shred_envelopes(crawls.first_entries(entries))
    return parsed_resources.select(
        "domain", "resource_id", "name", "permalink", "metadata", "envelope"
    )


def catalog_blob_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all crawls' raw catalog files into the blob store, and return each file with the crawl that last wrote it."""
    stored_blobs = ingest.ingest_crawls(
        _read_crawl_files(spark, data_dir), new_scratch_folder(spark, "blobs")
    ).read("blobs")
    return stored_blobs.selectExpr(
        "path", "mtime", "blob_checksum", "bigint(length(blob)) AS n_bytes", "crawl_no"
    )


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest crawl into a new namespace, and return each resource with its loaded and rejected column counts."""
    crawl = ingest.Crawl.of_table(_read_current_files(spark, data_dir))
    store = load.load_catalog(
        crawl,
        new_scratch_folder(spark, "catalog"),
        generate_unique_namespace("catalog"),
    )
    loaded_columns = store.read("columns").selectExpr(
        "resource_id", "true AS is_loaded"
    )
    rejected_columns = (
        store.read("quarantine")
        .filter("relation = 'column'")
        .selectExpr("resource_id", "false")
    )
    column_counts = (
        loaded_columns.union(rejected_columns)
        .groupBy("resource_id")
        .agg(
            *to_columns(
                "int(count_if(is_loaded)) AS n_columns",
                "int(count_if(NOT is_loaded)) AS n_rejected_columns",
            )
        )
    )
    loaded_resources = store.read("resources").select(
        "resource_id", "domain", "name", "description", "permalink", "envelope"
    )
    return (
        resources.shred_resources(loaded_resources)
        .join(column_counts, "resource_id", "left")
        .fillna(0)
    )


def catalog_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first crawl into a catalog, merge later crawls, apply the changes, then search for ``water``."""
    store = merge.merge_crawls(
        _read_crawl_files(spark, data_dir), new_scratch_folder(spark, "catalog")
    )
    catalog.apply_changes(store, read_input(spark, data_dir, "resource_changes"))
    aggregations = {
        "int(count(*)) AS n_columns": store.read("columns"),
        "int(sum(size(positions))) AS n_matches": store.read("resource_index").filter(
            "term = 'water'"
        ),
        "sort_array(collect_list(field_number)) AS hits": match(
            store.read("column_index"), columns.COLUMN_KEY, "water", "description"
        ),
    }
    report = store.read("resources").select(
        "resource_id", "domain", "name", "written_by"
    )
    for agg_expr, source_df in aggregations.items():
        report = report.join(
            source_df.groupBy("resource_id").agg(*to_columns(agg_expr)),
            "resource_id",
            "left",
        )
    return report.fillna(0).selectExpr(
        "* EXCEPT (hits)", "coalesce(hits, array()) AS hit_columns"
    )


def catalog_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest crawl into a namespace, and build a category and tag report from its four views."""
    namespace = generate_unique_namespace("catalog")
    crawl = ingest.Crawl.of_table(_read_current_files(spark, data_dir))
    load.load_catalog(
        crawl, new_scratch_folder(spark, "catalog"), namespace, indexes=()
    )
    return resources.category_tag_report(
        *(
            spark.table(qualified_table_name(namespace, name))
            for name in resources.FLAT_VIEWS
        )
    )


def dataset_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify stale or broken downloaded datasets from the latest crawl, and build requests to refresh them."""
    inputs = (
        read_input(spark, data_dir, name)
        for name in ("dataset_records", "stored_resources")
    )
    store = harvest.write_refresh_manifest(
        *inputs,
        _read_current_files(spark, data_dir),
        new_scratch_folder(spark, "refresh"),
    )
    return store.read("plan")


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest crawl, and return the quarantined files, entries and columns with their rejection reasons."""
    crawl = ingest.Crawl.of_table(_read_current_files(spark, data_dir))
    return load.load_catalog(
        crawl, new_scratch_folder(spark, "catalog"), indexes=()
    ).read("quarantine")


def catalog_load_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest crawl, then return the first 100 columns whose description mentions ``water``."""
    crawl = ingest.Crawl.of_table(_read_current_files(spark, data_dir))
    return load.load_and_search(
        crawl, new_scratch_folder(spark, "catalog"), "water", limit=100
    )


def catalog_load_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listed portals into a new namespace, and return each loaded column with its resource's portal and name."""
    store = load.load_listed_catalogs(
        read_domain_list(spark, data_dir),
        _read_current_files(spark, data_dir),
        new_scratch_folder(spark, "listed"),
        generate_unique_namespace("listed"),
    )
    loaded_resources = store.read("resources").selectExpr(
        "resource_id", "domain", "name AS resource_name"
    )
    enriched_columns = store.read("columns").join(loaded_resources, "resource_id")
    return enriched_columns.select(
        *columns.COLUMN_KEY, "domain", "resource_name", *columns.COLUMN_FIELDS
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest crawl into the stored catalog, and return the merge action for each resource."""
    stored_resources = read_input(spark, data_dir, "stored_resources")
    store = catalog.store_catalog(
        stored_resources, new_scratch_folder(spark, "catalog"), indexes=()
    )
    merged = merge.merge_crawl(
        store, _read_current_files(spark, data_dir), keep_domains=True
    )
    envelope_fields = ("page_views_total", "n_columns")
    return with_members(merged, *envelope_fields).select(
        "resource_id", "action", "domain", "name", *envelope_fields
    )


def catalog_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up a namespace of stored resources, changes and schema routes, then attach and describe the backup."""
    source_namespace = generate_unique_namespace("catalog")
    backup_namespace = generate_unique_namespace("backup")
    create_namespace(
        Store(spark, new_scratch_folder(spark, "namespace")), source_namespace
    )
    for name in ("stored_resources", "resource_changes", "schema_routes"):
        location = input_path(data_dir, name)
        register_external_table(
            spark, source_namespace, name, location, spark.read.parquet(location).schema
        )
    backup.attach_backup(
        spark,
        backup.copy_schema(
            spark, source_namespace, new_scratch_folder(spark, "backup")
        ).root,
        backup_namespace,
    )
    return backup.describe_namespace(spark, backup_namespace)


def resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each entry's portal, name, link and four timestamps directly from the latest crawl's files."""
    return crawls.resource_summary(_read_current_files(spark, data_dir))


def catalog_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file in the latest crawl is a usable catalog, and report the reason if not."""
    return crawls.audit_files(_read_current_files(spark, data_dir))


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog files to reprocess since the previous crawl, and changes that modification times miss."""
    return crawls.compare_latest_crawls(_read_crawl_files(spark, data_dir))


def catalog_real_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per resource and crawl, whether the metadata changed or only the page view counts."""
    return crawls.classify_resource_changes(
        repartition_small_scan(_read_crawl_files(spark, data_dir), "path", "crawl_no")
    )


def page_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portal's page view growth between consecutive crawls."""
    return crawls.page_view_growth(_read_crawl_files(spark, data_dir))


def harvest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest crawl's resource counts with the counts reported by each portal."""
    return crawls.harvest_coverage(
        read_domain_list(spark, data_dir), _read_current_files(spark, data_dir)
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that were added, dropped or changed type between the stored catalog and the latest crawl."""
    array_columns = COLUMN_ARRAYS[:3]
    crawled_entries = crawls.entries(
        crawls.catalog_files(_read_current_files(spark, data_dir)),
        "resource_id",
        *array_columns,
    )
    stored_resources = with_members(
        read_input(spark, data_dir, "stored_resources"), *array_columns
    )
    return columns.schema_drift(stored_resources, crawls.first_entries(crawled_entries))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate domains, resource ids and column keys in the data to be loaded."""
    return integrity.duplicate_keys(
        read_domain_list(spark, data_dir), _read_current_files(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find portals and resources referenced by resources, documents or datasets but missing from the catalog."""
    return integrity.missing_parents(
        read_domain_list(spark, data_dir),
        read_input(spark, data_dir, "stored_resources"),
        read_input(spark, data_dir, "layout_docs"),
        discover_datasets(read_input(spark, data_dir, "dataset_records")),
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that loading the latest crawl would write to each required field."""
    return integrity.missing_values(_read_current_files(spark, data_dir))


def catalog_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path in the current entries, at any depth, with its types and frequency per portal."""
    return json_paths.catalog_json_paths(_read_current_files(spark, data_dir))


def json_path_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON paths that were added, removed or changed type between a portal's crawls, and flag breaking changes."""
    return json_inventory.update_inventory(
        _read_crawl_files(spark, data_dir), new_scratch_folder(spark, "paths")
    ).read("drift")


def catalog_blob_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawls' catalog files as deduplicated chunks, then restore and verify each file."""
    restored = archive.restore_files(
        archive.archive_crawls(
            _read_crawl_files(spark, data_dir), new_scratch_folder(spark, "archive")
        )
    )
    file_stats = [
        "bigint(length(content)) AS n_bytes",
        f"{checksum('content')} AS blob_checksum",
        "pieces.size AS piece_sizes",
    ]
    return archive.verify_restored_files(
        restored.selectExpr(
            "path", "crawl_no", "mtime", *file_stats, "n_new_bytes", "is_intact"
        )
    )
