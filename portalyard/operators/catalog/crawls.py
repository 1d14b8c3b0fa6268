"""Parse and audit crawled catalog files and their entries.

``files`` has ``path``, ``mtime`` and ``content``; ``crawls`` adds ``crawl_no``. Either may contain duplicate rows.
Deduplication happens after parsing, when the rows are narrow, to avoid shuffling whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.json import is_json, extract_results, results, try_decode_utf8
from portalyard.functions.paths import checksum, is_catalog_path
from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.functions.times import parse_iso_timestamp
from portalyard.operators.catalog.envelopes import (
    TIMESTAMP_FIELDS,
    envelope_type,
    unpack_members,
    with_checksums,
    with_members,
)
from portalyard.operators.catalog.listings import latest_listings
from portalyard.operators.ordering import first_per_key

_ENTRIES_PER_CHUNK = 256
_TEXT = try_decode_utf8("content")
_FILE_REJECTION_REASON = f"""CASE
    WHEN content IS NULL THEN 'unreadable'
    WHEN length(content) = 0 THEN 'empty'
    WHEN {_TEXT} IS NULL THEN 'bad_encoding'
    WHEN {is_json(_TEXT)} THEN 'no_results'
    ELSE 'bad_json'
END"""
_CRAWL_HISTORY_WINDOW = "OVER (PARTITION BY resource_id ORDER BY crawl_no)"


def crawl_numbers(crawls: DataFrame) -> list[int]:
    """Return the distinct crawl numbers in ascending order."""
    return sorted(
        row.crawl_no for row in crawls.select("crawl_no").distinct().collect()
    )


def files_for_crawls(crawls: DataFrame, *crawl_nos: int) -> DataFrame:
    """Return the files of the given crawls. The filter uses literals so that the scan can prune other crawls."""
    return crawls.filter(f"crawl_no IN ({', '.join(map(str, crawl_nos)) or 'NULL'})")


def current_files(crawls: DataFrame) -> DataFrame:
    """Return the files of the latest crawl."""
    latest_crawl_no = crawls.selectExpr("max(crawl_no)").first()[0]
    return (
        crawls if latest_crawl_no is None else files_for_crawls(crawls, latest_crawl_no)
    ).drop("crawl_no")


def catalog_files(files: DataFrame) -> DataFrame:
    """Filter to files whose path matches the catalog naming convention."""
    return files.filter(is_catalog_path("path"))


def with_json_validity(files: DataFrame) -> DataFrame:
    """Add ``is_valid``, which is true if the content is a single UTF-8 encoded JSON value."""
    return files.selectExpr("*", f"{is_json(_TEXT)} AS is_valid")


def explode_results(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per entry, with its ``pos`` and its JSON text as ``envelope``."""
    return files.selectExpr(
        "*", f"posexplode({extract_results(_TEXT)}) AS (pos, envelope)"
    ).drop("content")


def _redistribute_entries(entries_df: DataFrame) -> DataFrame:
    """Repartition entries so that the envelopes of a large file are parsed in parallel."""
    return entries_df.repartition(*to_columns("path", f"pos DIV {_ENTRIES_PER_CHUNK}"))


def entries(files: DataFrame, *members: str) -> DataFrame:
    """Explode ``content`` into one row per entry, with its ``pos`` and ``members``. Invalid files produce no rows.

    The ``envelope`` member is the entry's full JSON text. Unless it is requested, each file is parsed in a single pass.
    """
    if "envelope" in members:
        return with_members(
            _redistribute_entries(explode_results(files)),
            *(name for name in members if name != "envelope"),
        )
    parsed = files.selectExpr(
        "*", f"posexplode({results(_TEXT, envelope_type(members))}) AS (pos, _parsed)"
    )
    return unpack_members(parsed.drop("content"), members)


def distinct_entries(files: DataFrame, *members: str) -> DataFrame:
    """Return ``(path, pos, members...)`` for each entry in one crawl's catalog files, deduplicating repeated files."""
    return entries(catalog_files(files).select("path", "content"), *members).distinct()


def first_entries(all_entries: DataFrame, *within: str) -> DataFrame:
    """Return the first entry, ordered by path and position, per non-null ``resource_id`` and ``within`` columns."""
    return first_per_key(
        all_entries.filter("resource_id IS NOT NULL"),
        ["resource_id", *within],
        ["path", "pos"],
    )


def read_entries(files: DataFrame) -> DataFrame:
    """Return ``(path, status, pos, envelope, resource_id, domain)`` for a load, parsing each file once.

    A file without entries produces one row with a null ``pos``; its ``status`` is ``ok`` or the rejection reason.
    """
    parsed = with_column_evaluated_once(
        files.select("path", "content"), "envelopes", extract_results(_TEXT)
    )
    validated = with_column_evaluated_once(
        parsed, "status", f"IF(envelopes IS NULL, {_FILE_REJECTION_REASON}, 'ok')"
    )
    entries_df = validated.selectExpr(
        "path", "status", "posexplode_outer(envelopes) AS (pos, envelope)"
    )
    return with_members(_redistribute_entries(entries_df), "resource_id", "domain")


def rejected_files(entries_df: DataFrame) -> DataFrame:
    """Return ``(path, reason)`` for each invalid catalog file in the output of :func:`read_entries`."""
    return (
        entries_df.filter("status != 'ok'")
        .selectExpr("path", "status AS reason")
        .distinct()
    )


def rejected_entries(entries_df: DataFrame) -> DataFrame:
    """Return ``(path, pos, resource_id, reason)`` for :func:`read_entries` entries with a missing or duplicate id."""
    entry_keys = entries_df.filter("pos IS NOT NULL").select(
        "path", "pos", "resource_id"
    )
    rejected = entry_keys.join(
        first_entries(entry_keys), ["path", "pos"], "anti"
    ).distinct()
    return rejected.selectExpr(
        "*", "IF(resource_id IS NULL, 'missing_id', 'repeated_id') AS reason"
    )


def distinct_domains(resources: DataFrame) -> DataFrame:
    """Return the distinct non-null domains of the given entries or resources."""
    return resources.select("domain").dropna().distinct()


def resource_summary(files: DataFrame) -> DataFrame:
    """Return each entry that has a domain, with its name, permalink and four timestamps truncated to seconds."""
    entries_df = distinct_entries(
        files, "resource_id", "domain", *TIMESTAMP_FIELDS, "resource_name", "permalink"
    )
    return entries_df.filter("domain IS NOT NULL").selectExpr(
        "resource_id",
        "domain AS resource_domain",
        *(
            f"date_trunc('second', {parse_iso_timestamp(field)}) AS {field}"
            for field in TIMESTAMP_FIELDS
        ),
        "resource_name",
        "permalink",
    )


def with_file_status(files: DataFrame) -> DataFrame:
    """Add ``n_entries`` and ``status``, which is ``ok`` or the reason the content is not a valid catalog."""
    with_counts = with_column_evaluated_once(
        files, "n_entries", f"array_size({results(_TEXT, 'struct<link:string>')})"
    )
    return with_counts.selectExpr(
        "*", f"IF(n_entries IS NULL, {_FILE_REJECTION_REASON}, 'ok') AS status"
    )


def unusable_files(files: DataFrame, *key: str) -> DataFrame:
    """Return ``(key..., reason)`` for each file without a parsable ``results`` array."""
    return (
        with_file_status(files)
        .filter("n_entries IS NULL")
        .selectExpr(*key, "status AS reason")
        .distinct()
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return ``(path, mtime, status, n_bytes, checksum, n_entries)`` per file. Non-catalog files are ``ignored``."""
    is_catalog = is_catalog_path("path")
    masked = files.selectExpr(
        "path", "mtime", f"IF({is_catalog}, content, NULL) AS content"
    )
    audited = with_file_status(masked).selectExpr(
        "path",
        "mtime",
        f"IF({is_catalog}, status, 'ignored') AS status",
        "bigint(length(content)) AS n_bytes",
        f"{checksum('content')} AS checksum",
        "bigint(n_entries) AS n_entries",
    )
    return audited.distinct()


def compare_latest_crawls(crawls: DataFrame) -> DataFrame:
    """Diff the last two crawls by catalog path, reporting whether ``mtime`` requires a read and how content changed."""
    crawl_nos = crawl_numbers(crawls)[-2:]
    is_new = f"crawl_no = {crawl_nos[-1]}" if crawl_nos else "false"
    digests = catalog_files(files_for_crawls(crawls, *crawl_nos)).selectExpr(
        "path",
        f"{is_new} AS is_new",
        "struct(mtime, sha2(content, 256) AS digest) AS file",
    )
    versions = digests.groupBy("path").agg(
        *to_columns(
            "max(IF(is_new, NULL, file)) AS old", "max(IF(is_new, file, NULL)) AS new"
        )
    )
    change_expr = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'gone'
        WHEN old.digest IS NULL OR new.digest IS NULL THEN 'unreadable'
        WHEN old.digest = new.digest THEN 'same'
        ELSE 'rewritten'
    END"""
    return versions.selectExpr(
        "path",
        "old.mtime AS old_mtime",
        "new.mtime AS new_mtime",
        "coalesce(new.mtime > coalesce(old.mtime, 0), false) AS needs_read",
        f"{change_expr} AS change",
    )


def classify_resource_changes(crawls: DataFrame) -> DataFrame:
    """Classify each resource as ``new``, ``same``, ``views_only`` or ``changed`` since it was last crawled."""
    entries_df = entries(catalog_files(crawls).drop("mtime"), "envelope", "resource_id")
    snapshots = first_entries(with_checksums(entries_df).drop("envelope"), "crawl_no")
    status_expr = f"""CASE
        WHEN lag(stable_checksum) {_CRAWL_HISTORY_WINDOW} IS NULL THEN 'new'
        WHEN lag(stable_checksum) {_CRAWL_HISTORY_WINDOW} != stable_checksum THEN 'changed'
        WHEN lag(views_json) {_CRAWL_HISTORY_WINDOW} <=> views_json THEN 'same'
        ELSE 'views_only'
    END"""
    return snapshots.selectExpr(
        "resource_id", "crawl_no", f"{status_expr} AS status", "stable_checksum"
    )


def page_view_growth(crawls: DataFrame) -> DataFrame:
    """Sum the page views gained per portal and crawl. A counter that decreased is treated as a reset and adds zero."""
    entries_df = entries(
        catalog_files(crawls).drop("mtime"), "resource_id", "domain", "page_views_total"
    )
    view_counts = first_entries(entries_df, "crawl_no").filter(
        "page_views_total IS NOT NULL"
    )
    deltas = view_counts.selectExpr(
        "*", f"page_views_total - lag(page_views_total) {_CRAWL_HISTORY_WINDOW} AS rise"
    )
    return (
        deltas.filter("rise IS NOT NULL")
        .groupBy("domain", "crawl_no")
        .agg(
            *to_columns(
                "count(*) AS n_resources",
                "count_if(rise < 0) AS n_resets",
                "sum(greatest(rise, 0)) AS views_gained",
            )
        )
    )


def harvest_coverage(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile each portal's listed resource count with the number of entries and distinct ids in its files."""
    expected_counts = latest_listings(listings).selectExpr(
        "domain", "count AS listed_count"
    )
    actual_counts = (
        distinct_entries(files, "domain", "resource_id")
        .filter("domain IS NOT NULL")
        .groupBy("domain")
        .agg(
            *to_columns("count(*) AS n_entries", "count(DISTINCT resource_id) AS n_ids")
        )
    )
    status_expr = """CASE
        WHEN listed_count IS NULL THEN 'unknown'
        WHEN n_ids = listed_count THEN 'complete'
        WHEN n_ids < listed_count THEN 'short'
        ELSE 'surplus'
    END"""
    joined = expected_counts.join(actual_counts, "domain", "full").fillna(
        0, ["n_entries", "n_ids"]
    )
    return joined.selectExpr("*", f"{status_expr} AS status")
