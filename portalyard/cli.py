"""Command-line interface. Each command is a function whose parameters define its arguments and options."""

import argparse
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from portalyard import plans
from portalyard.functions.paths import RESOURCE_ID
from portalyard.jobs import archive as archives
from portalyard.jobs import backup as backups
from portalyard.jobs import (
    catalog,
    datasets,
    harvest,
    ingest,
    json_inventory,
    layouts,
    load,
    mapping,
    merge,
    models,
    normalize,
    skipping,
    typed_tables,
)
from portalyard.jobs.areas import write_areas
from portalyard.jobs.range_backup import repair_backup, restore_backup
from portalyard.jobs.raw_inputs import import_folder, is_parquet_table, open_input
from portalyard.jobs.search import (
    run_saved_searches,
    search_catalog,
    search_catalog_resources,
)
from portalyard.operators.catalog.crawls import current_files
from portalyard.operators.catalog.listings import read_domain_list
from portalyard.operators.datasets.determinants import MAX_SOURCE_COLUMNS
from portalyard.operators.datasets.records import LEADING_COLUMNS
from portalyard.session import build_session
from portalyard.sources.inputs import read_input, stream_input
from portalyard.sources.store import Store
from portalyard.streaming import catalog as catalog_feeds
from portalyard.streaming.feeds import follow
from portalyard.streaming.lag import match_changes_to_crawls, keep_first_sightings
from portalyard.streaming.profile import count_cell_types

_USAGE_NOTE = "An input that ends in .parquet is read as a table, any other as a folder of downloaded files."
_COMMANDS: dict[str, Callable] = {}


def _register_command(name: str) -> Callable[[Callable], Callable]:
    return lambda func: _COMMANDS.setdefault(name, func)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in :mod:`portalyard.plans`, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def _open_crawl(spark: SparkSession, files: str) -> ingest.Crawl:
    if is_parquet_table(files):
        return ingest.Crawl.of_table(
            current_files(open_input(spark, "crawl_files", files))
        )
    return ingest.Crawl.of_folder(spark, files)


@_register_command("queries")
def _queries() -> str:
    """List the built-in queries."""
    return "\n".join(
        f"{name:28}{query.__doc__}" for name, query in get_builtin_queries().items()
    )


@_register_command("import")
def _import(
    spark: SparkSession,
    table: str,
    folder: str,
    data_dir: str,
    crawl_no: int | None = None,
) -> str:
    """Import a folder of downloaded files as an input table for the built-in queries."""
    import_folder(spark, table, folder, data_dir, crawl_no)
    return f"{table} has {read_input(spark, data_dir, table).count()} rows"


@_register_command("query")
def _query(
    spark: SparkSession, name: str, data_dir: str, out: str | None = None
) -> DataFrame | Store:
    """Run a built-in query on a folder of input tables, and show the result or write it to a store."""
    queries = get_builtin_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name}. The command 'queries' lists them.")
    result_df = queries[name](spark, data_dir)
    if out is None:
        return result_df
    store = Store(spark, out)
    store.write(name, result_df)
    store.commit()
    return store


@_register_command("show")
def _show(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Show a table from a store."""
    return Store(spark, store).read(table)


@_register_command("manifest")
def _manifest(
    spark: SparkSession,
    domain_lists: str,
    service_url: str,
    out: str,
    page_size: int | None = None,
) -> Store:
    """Write the catalog download manifest for the listed portals."""
    return harvest.write_catalog_manifest(
        open_input(spark, "domain_lists", domain_lists), service_url, out, page_size
    )


@_register_command("harvest")
def _harvest(
    spark: SparkSession,
    domain_lists: str,
    service_url: str,
    folder: str,
    out: str,
    page_size: int | None = None,
    mirror: str | None = None,
) -> Store:
    """Download the catalog of every listed portal into a folder."""
    responses_df = open_input(spark, "domain_lists", domain_lists)
    return harvest.harvest_catalogs(
        responses_df, service_url, folder, out, page_size, mirror
    )


@_register_command("links")
def _links(
    spark: SparkSession,
    notebooks: str,
    default_host: str,
    out: str,
    download_to: str | None = None,
) -> Store:
    """Write a download manifest for the datasets linked from notebooks, and optionally download them."""
    store = harvest.write_download_manifest(
        open_input(spark, "notebooks", notebooks), default_host, out
    )
    return (
        harvest.download(store.read("manifest"), download_to, out)
        if download_to
        else store
    )


@_register_command("link-report")
def _link_report(
    spark: SparkSession, notebooks: str, downloads: str, out: str
) -> Store:
    """Profile the datasets linked from notebooks, and list those not yet downloaded."""
    records_df = open_input(spark, "dataset_records", downloads)
    return harvest.write_linked_dataset_report(
        open_input(spark, "notebooks", notebooks), records_df, out
    )


@_register_command("ingest")
def _ingest(spark: SparkSession, files: str, out: str, flat: bool = False) -> Store:
    """Ingest raw catalog files to bring a store up to date."""
    if is_parquet_table(files):
        return ingest.ingest_crawls(open_input(spark, "crawl_files", files), out)
    return ingest.ingest_folder(spark, files, out, recursive=not flat)


@_register_command("archive")
def _archive(spark: SparkSession, files: str, out: str, crawl_no: int = 1) -> Store:
    """Add a table of crawls, or a folder as a single crawl, to an archive with chunk-level deduplication."""
    if is_parquet_table(files):
        return archives.archive_crawls(open_input(spark, "crawl_files", files), out)
    store = Store(spark, out)
    archives.archive_crawl(store, ingest.Crawl.of_folder(spark, files), crawl_no)
    return store


@_register_command("restore")
def _restore(spark: SparkSession, archive: str, folder: str, crawl_no: int = 1) -> str:
    """Restore a crawl's files from an archive to a folder, verifying them byte for byte."""
    return f"{archives.restore_folder(Store(spark, archive), crawl_no, folder)} files restored"


@_register_command("check-archive")
def _check_archive(
    spark: SparkSession, archive: str, mend_from: str | None = None
) -> DataFrame:
    """List an archive's corrupt files, optionally after repairing its chunks from the given catalog files."""
    store = Store(spark, archive)
    if mend_from:
        archives.repair_archive(store, _open_crawl(spark, mend_from))
    return archives.find_corrupt_files(store)


@_register_command("expire")
def _expire(spark: SparkSession, archive: str, keep_from: str) -> str:
    """Expire archived crawls before the given crawl number, along with chunks that no later crawl references."""
    return f"{archives.expire_crawls(Store(spark, archive), int(keep_from))} bytes of pieces expired"


@_register_command("json-drift")
def _json_drift(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Add the imported crawls to the JSON path inventory, and show breaking schema changes."""
    store = json_inventory.update_inventory(
        read_input(spark, data_dir, "crawl_files"), out
    )
    return store.read("drift").filter("is_breaking")


@_register_command("load")
def _load(
    spark: SparkSession,
    files: str,
    out: str,
    namespace: str | None = None,
    strict: bool = False,
) -> Store:
    """Load catalog files into validated tables with full-text indexes."""
    return load.load_catalog(_open_crawl(spark, files), out, namespace, strict)


@_register_command("load-listed")
def _load_listed(
    spark: SparkSession,
    domain_lists: str,
    files: str,
    out: str,
    namespace: str | None = None,
    strict: bool = False,
) -> Store:
    """Load the catalogs of the listed portals, preserving the full JSON envelopes."""
    listings = read_domain_list(open_input(spark, "domain_lists", domain_lists))
    current_files_df = current_files(open_input(spark, "crawl_files", files))
    return load.load_listed_catalogs(listings, current_files_df, out, namespace, strict)


@_register_command("search")
def _search(
    spark: SparkSession,
    store: str,
    words: str,
    limit: int = 20,
    field: str = "description",
    before: str = "<b>",
    after: str = "</b>",
) -> DataFrame:
    """Search a stored catalog for columns that match the search terms."""
    return search_catalog(Store(spark, store), words, limit, field, (before, after))


@_register_command("search-resources")
def _search_resources(
    spark: SparkSession, store: str, words: str, limit: int = 20
) -> DataFrame:
    """Search a stored catalog for resources whose name or description matches the search terms."""
    return search_catalog_resources(Store(spark, store), words, limit)


@_register_command("answer")
def _answer(
    spark: SparkSession, store: str, requests: str, kind: str = "page", limit: int = 10
) -> DataFrame:
    """Run saved searches against a catalog's indexes: page, boolean, phrase, completions or ranked."""
    return run_saved_searches(
        Store(spark, store), open_input(spark, "search_requests", requests), kind, limit
    )


@_register_command("store")
def _store(spark: SparkSession, resources: str, out: str) -> Store:
    """Create a catalog from a resource table."""
    return catalog.store_catalog(open_input(spark, "stored_resources", resources), out)


def _open_existing_catalog(spark: SparkSession, folder: str) -> Store:
    store = catalog.open_catalog(spark, folder)
    if "resources" not in store:
        raise SystemExit(
            f"There is no catalog in {folder}. The commands 'load' and 'store' make one."
        )
    return store


@_register_command("merge")
def _merge(
    spark: SparkSession, files: str, store: str, keep_domains: bool = False
) -> DataFrame:
    """Merge a crawl into a catalog, rewriting only the resources that changed."""
    crawl_df = current_files(open_input(spark, "crawl_files", files))
    return (
        merge.merge_crawl(_open_existing_catalog(spark, store), crawl_df, keep_domains)
        .groupBy("action")
        .count()
    )


@_register_command("apply")
def _apply(spark: SparkSession, changes: str, store: str) -> Store:
    """Apply a table of inserts, updates and deletes to a catalog."""
    catalog_store = _open_existing_catalog(spark, store)
    catalog.apply_changes(catalog_store, open_input(spark, "resource_changes", changes))
    return catalog_store


@_register_command("refresh")
def _refresh(
    spark: SparkSession, downloads: str, resources: str, files: str, out: str
) -> Store:
    """Write a download manifest for the datasets that a crawl shows to be stale or broken."""
    records_df = open_input(spark, "dataset_records", downloads)
    resources_df = open_input(spark, "stored_resources", resources)
    return harvest.write_refresh_manifest(
        records_df,
        resources_df,
        current_files(open_input(spark, "crawl_files", files)),
        out,
    )


@_register_command("backup")
def _backup(
    spark: SparkSession, namespace: str, destination: str, attach_as: str | None = None
) -> Store:
    """Back up every table in a namespace, and optionally attach the backup under another name."""
    store = backups.copy_schema(spark, namespace, destination)
    if attach_as:
        backups.attach_backup(spark, destination, attach_as)
    return store


@_register_command("repair-backup")
def _repair_backup(
    spark: SparkSession, table: str, backup: str, key: str = "resource_id"
) -> DataFrame:
    """Create or verify the backup of a Parquet table, copying only the key ranges that differ."""
    return repair_backup(spark.read.parquet(table), key.split(","), backup).read(
        "differences"
    )


@_register_command("restore-backup")
def _restore_backup(spark: SparkSession, backup: str, out: str) -> Store:
    """Restore what 'repair-backup' keeps, verified by the digests that its source had."""
    return restore_backup(spark, backup, out)


@_register_command("define-tables")
def _define_tables(spark: SparkSession, resources: str, routes: str, out: str) -> Store:
    """Write a typed table definition for every eligible resource."""
    routes_df = open_input(spark, "schema_routes", routes)
    return typed_tables.define_tables(
        open_input(spark, "stored_resources", resources), routes_df, out
    )


@_register_command("create-tables")
def _create_tables(spark: SparkSession, store: str, schema: str | None = None) -> str:
    """Drop and recreate the empty tables that 'define-tables' defined."""
    return f"{typed_tables.recreate_tables(Store(spark, store), schema)} tables created"


@_register_command("load-tables")
def _load_tables(
    spark: SparkSession, downloads: str, resources: str, out: str
) -> Store:
    """Load the downloaded datasets with their declared column types."""
    records_df = open_input(spark, "dataset_records", downloads)
    return typed_tables.load_typed_tables(
        records_df, open_input(spark, "stored_resources", resources), out
    )


@_register_command("map")
def _map(
    spark: SparkSession,
    folder: str,
    out: str,
    detect: bool = False,
    encoding: str | None = None,
    forget_gone: bool = False,
) -> Store:
    """Register a folder's CSV and TSV datasets for querying in place. Rerunning adds new files."""
    return mapping.map_folder(
        spark, folder, out, detect, encoding, forget_gone=forget_gone
    )


@_register_command("check-map")
def _check_map(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """List the dataset files modified, deleted or added since 'map' registered a folder."""
    return mapping.audit_mapping(spark, folder, store).filter("status != 'current'")


@_register_command("open")
def _open(
    spark: SparkSession, store: str, dataset: str, typed: bool = False
) -> DataFrame:
    """Show a dataset registered by 'map', given its path or table name."""
    return mapping.open_dataset(Store(spark, store), dataset, typed=typed)


@_register_command("sql")
def _sql(
    spark: SparkSession, store: str, statement: str, text: bool = False
) -> DataFrame:
    """Run SQL on the datasets registered by 'map'. Without --text, each cell x is a struct with x.number and x.text."""
    mapping.attach_datasets(
        spark,
        store,
        re.findall(rf"vsv_{RESOURCE_ID}(?:_\d+)?", statement),
        typed=not text,
    )
    return spark.sql(statement)


@_register_command("bound")
def _bound(spark: SparkSession, store: str) -> str:
    """Compute per-split column min/max statistics for the files registered by 'map', so 'find' can skip splits."""
    return f"{skipping.update_split_bounds(Store(spark, store))} files read"


@_register_command("find")
def _find(
    spark: SparkSession,
    store: str,
    column: str,
    value: str,
    up_to: str | None = None,
    numbers: bool = False,
) -> DataFrame:
    """Find rows across all registered datasets where a column equals a value, or lies between it and --up-to."""
    bounds = (float(bound) if numbers else bound for bound in (value, up_to or value))
    return skipping.read_rows_between(Store(spark, store), column, *bounds)


@_register_command("page")
def _page(
    spark: SparkSession, store: str, dataset: str, first: int = 1, records: int = 20
) -> DataFrame:
    """Show a page of records at any offset in a registered dataset, without scanning the preceding records."""
    return skipping.read_dataset_page(
        Store(spark, store), dataset, first, records
    ).orderBy("record_no")


@_register_command("detect")
def _detect(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load delimited files by detecting their delimiter and encoding, and show those where detection is uncertain."""
    return mapping.load_unknown_files(spark, folder, out).read("doubtful")


@_register_command("profile")
def _profile(
    spark: SparkSession, downloads: str, out: str, columns: int = LEADING_COLUMNS
) -> Store:
    """Count the rows of each dataset, grouped by the cell types of its leading columns."""
    return datasets.write_profile(
        open_input(spark, "dataset_records", downloads), out, columns
    )


@_register_command("export")
def _export(spark: SparkSession, downloads: str, out: str) -> str:
    """Export every dataset as TSV, and print the output folder."""
    return datasets.export_tsv(
        open_input(spark, "dataset_records", downloads), out
    ).properties["export_folder"]


@_register_command("areas")
def _areas(spark: SparkSession, downloads: str, out: str) -> Store:
    """Compute each dataset's geographic footprint, and spatially join its rows to the polygons in other rows."""
    return write_areas(open_input(spark, "dataset_records", downloads), out)


@_register_command("clean")
def _clean(spark: SparkSession, downloads: str, out: str) -> DataFrame:
    """Write the dataset records with safe repairs applied, and count the proposed repairs by status and reason."""
    store = datasets.clean_datasets(
        open_input(spark, "dataset_records", downloads), out
    )
    return store.read("audit").groupBy("status", "grounds").count()


@_register_command("normalize")
def _normalize(
    spark: SparkSession,
    downloads: str,
    out: str,
    key_columns: int = MAX_SOURCE_COLUMNS,
    clean: bool = False,
) -> Store:
    """Decompose each portal's datasets into shared, normalized tables. --key-columns 0 allows any lookup key length."""
    records_df = open_input(spark, "dataset_records", downloads)
    if clean:
        records_df = (
            datasets.clean_datasets(records_df, out)
            .read("records")
            .select(*records_df.columns)
        )
    return normalize.normalize_portals(records_df, out, key_columns or None)


@_register_command("layouts")
def _layouts(spark: SparkSession, documents: str, out: str) -> Store:
    """Extract the pages, fonts and text boxes of PDF layout documents as TSV files."""
    return layouts.extract_layouts(open_input(spark, "layout_docs", documents), out)


@_register_command("code-lists")
def _code_lists(spark: SparkSession, documents: str, downloads: str, out: str) -> Store:
    """Extract code lists from data dictionaries and validate them against the datasets."""
    records_df = open_input(spark, "dataset_records", downloads)
    return layouts.write_code_lists(
        open_input(spark, "layout_docs", documents), records_df, out
    )


@_register_command("decode")
def _decode(spark: SparkSession, documents: str, downloads: str, out: str) -> Store:
    """Write every data row with its codes replaced by their labels from the data dictionaries."""
    records_df = open_input(spark, "dataset_records", downloads)
    return layouts.write_decoded_rows(
        open_input(spark, "layout_docs", documents), records_df, out
    )


@_register_command("train-categories")
def _train_categories(spark: SparkSession, resources: str, out: str) -> DataFrame:
    """Train and save the category classifier, and show its held-out accuracy."""
    return models.train_categories(
        open_input(spark, "stored_resources", resources), out
    ).read("accuracy")


@_register_command("train-types")
def _train_types(
    spark: SparkSession, downloads: str, resources: str, out: str
) -> DataFrame:
    """Train and save the column type classifier, and show its held-out accuracy."""
    records_df = open_input(spark, "dataset_records", downloads)
    return models.train_column_types(
        records_df, open_input(spark, "stored_resources", resources), out
    ).read("accuracy")


@_register_command("follow")
def _follow(
    spark: SparkSession, feed: str, data_dir: str, out: str, interval: str | None = None
) -> Store:
    """Incrementally update a table from a streaming feed: ingest, changes, alerts, counts, types or lags."""
    read_stream = partial(stream_input, spark, data_dir)
    if feed == "changes":
        if "resources" not in catalog.open_catalog(spark, out):
            catalog.store_catalog(read_input(spark, data_dir, "stored_resources"), out)
        stream_df = read_stream("resource_changes")
        merge_batch = catalog_feeds.apply_change_batch
    elif feed == "alerts":
        requests_df = read_input(spark, data_dir, "search_requests")
        stream_df = read_stream("resource_changes")
        merge_batch = catalog_feeds.make_alert_merger(requests_df)
    elif feed == "counts":
        stream_df = read_stream("resource_changes")
        merge_batch = catalog_feeds.count_changes
    elif feed == "ingest":
        stream_df = read_stream("crawl_files")
        merge_batch = catalog_feeds.ingest_files
    elif feed == "types":
        stream_df = read_stream("dataset_records")
        merge_batch = count_cell_types
    elif feed == "lags":
        stream_df = match_changes_to_crawls(
            read_stream("resource_changes"), read_stream("crawl_files")
        )
        merge_batch = keep_first_sightings
    else:
        raise SystemExit(f"There is no feed {feed}.")
    follow(stream_df, out, merge_batch, interval).awaitTermination()
    return Store(spark, out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="portalyard", description=_USAGE_NOTE)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, func in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        for parameter in inspect.signature(func).parameters.values():
            option = "--" + parameter.name.replace("_", "-")
            value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
            if value_type is bool:
                subparser.add_argument(option, action="store_true")
            elif parameter.default is not parameter.empty:
                subparser.add_argument(
                    option, type=value_type, default=parameter.default
                )
            elif value_type is not SparkSession:
                subparser.add_argument(parameter.name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result."""
    args = vars(_build_parser().parse_args(argv))
    func = _COMMANDS[args.pop("command")]
    n_rows = args.pop("rows")
    if "spark" in inspect.signature(func).parameters:
        args["spark"] = SparkSession.getActiveSession() or build_session()
    result = func(**args)
    if isinstance(result, DataFrame):
        result.show(n_rows, truncate=100)
    elif isinstance(result, Store):
        print(
            f"{result.root} is at version {result.version} with the tables {', '.join(result.names)}"
        )
    else:
        print(result)
