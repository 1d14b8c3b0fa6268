"""A deduplicated, content-addressed archive of every crawl's catalog files.

Most of a catalog is unchanged between crawls, but a changed view counter shifts all subsequent bytes. Content-defined
chunking is robust to such shifts. The store has two tables, and each crawl only appends to them:

``pieces``  one row per chunk: ``digest`` (SHA-256) and ``content``
``files``   ``path``, ``crawl_no``, ``mtime``, the original's ``n_bytes`` and ``blob_checksum``, its chunk list
            (``pieces``), and ``n_new_bytes``, the total size of the chunks it added to the archive

Because chunks are shared, one corrupt chunk affects every file that references it, including those of later crawls.
:func:`find_corrupt_files` lists them and :func:`repair_archive` replaces the chunk. :func:`expire_crawls` limits growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.chunking import TARGET_PIECE, content_defined_chunks
from portalyard.functions.paths import checksum, is_safe_relative_path
from portalyard.functions.sql import to_columns
from portalyard.jobs.ingest import Crawl
from portalyard.operators.catalog.crawls import (
    catalog_files,
    crawl_numbers,
    files_for_crawls,
)
from portalyard.operators.constraints import ConstraintError
from portalyard.operators.joins import join_lookup, join_salted, apply_bloom_filter
from portalyard.operators.ordering import first_per_key
from portalyard.sources.files import write_lines
from portalyard.sources.scratch import materialize
from portalyard.sources.store import Store, with_sort_column

_FILE_KEY = ["path", "crawl_no"]


def archive_crawl(
    store: Store, crawl: Crawl, crawl_no: int, chunk_bytes: int = TARGET_PIECE
) -> None:
    """Archive a crawl's readable catalog files and commit. Files already archived under ``crawl_no`` are not read.

    Chunks are deduplicated by digest alone. Smaller chunks deduplicate better but require more digests; an archive
    keeps the ``chunk_bytes`` it was created with. Expired crawls are skipped.
    """
    if crawl_no < store.properties.get("kept_from", crawl_no):
        return
    archived = store.read("files", "path string, crawl_no int").filter(
        F.col("crawl_no") == crawl_no
    )
    pending = catalog_files(crawl.listing).join(archived, "path", "anti")
    files = _chunk_files(
        crawl.read(pending), store.properties.setdefault("piece_bytes", chunk_bytes)
    )
    if "files" in store and files.isEmpty():
        return

    chunk_refs = files.selectExpr("path", "inline(cuts)")
    stored_digests = apply_bloom_filter(
        store.read("pieces", "digest binary").select("digest"), chunk_refs, "digest"
    )
    new_chunks = first_per_key(chunk_refs, ["digest"], ["path", "start"]).join(
        stored_digests, "digest", "anti"
    )
    file_aggs = to_columns(
        "collect_list(struct(start, size, digest)) AS new", "sum(size) AS n_new_bytes"
    )
    new_by_file = materialize(new_chunks.groupBy("path").agg(*file_aggs))
    chunk_sources = (
        apply_bloom_filter(files, new_by_file, "path")
        .join(new_by_file, "path")
        .selectExpr("content", "inline(sort_array(new))")
    )
    _append(
        store,
        "pieces",
        chunk_sources.selectExpr(
            "digest", "substring(content, start, size) AS content"
        ),
        "digest",
    )
    file_metadata = files.selectExpr(
        "path",
        f"{crawl_no:d} AS crawl_no",
        "mtime",
        "bigint(length(content)) AS n_bytes",
        f"{checksum('content')} AS blob_checksum",
        "transform(cuts, cut -> struct(cut.digest, cut.size)) AS pieces",
    )
    file_rows = file_metadata.join(new_by_file.drop("new"), "path", "left").fillna(
        0, "n_new_bytes"
    )
    _append(store, "files", with_sort_column(file_rows, "path"), "path")
    store.commit()


def archive_crawls(
    crawls: DataFrame, out: str, chunk_bytes: int = TARGET_PIECE
) -> Store:
    """Archive a table of numbered crawls in order, with one commit per crawl. A rerun adds only missing files."""
    store = Store(crawls.sparkSession, out)
    for crawl_no in crawl_numbers(crawls) or [0]:
        archive_crawl(
            store,
            Crawl.of_table(files_for_crawls(crawls, crawl_no)),
            crawl_no,
            chunk_bytes,
        )
    return store


def restore_files(
    store: Store, crawl_no: int | None = None, path: str | None = None
) -> DataFrame:
    """Return the archived ``files``, optionally filtered by crawl or path, with ``content`` reassembled from chunks.

    ``is_intact`` is true if the content matches the original checksum. A salted join handles skew from shared chunks.
    """
    files = store.read("files")
    for name, value in (("crawl_no", crawl_no), ("path", path)):
        files = files if value is None else files.filter(F.col(name) == value)
    chunk_refs = files.selectExpr(
        *_FILE_KEY, "posexplode(pieces.digest) AS (place, digest)"
    )
    file_chunks = join_salted(
        chunk_refs,
        apply_bloom_filter(store.read("pieces"), chunk_refs, "digest"),
        ["digest"],
        spread_by=[*_FILE_KEY, "place"],
    )
    contents = file_chunks.groupBy(*_FILE_KEY).agg(
        F.expr("listagg(content) WITHIN GROUP (ORDER BY place) AS content")
    )
    restored = files.join(contents, _FILE_KEY, "left").withColumn(
        "content", F.expr("coalesce(content, X'')")
    )
    return restored.withColumn(
        "is_intact", F.expr(f"{checksum('content')} = blob_checksum")
    )


def verify_restored_files(restored: DataFrame) -> DataFrame:
    """Materialize the output of :func:`restore_files`, or a projection of it, and raise if any file is corrupt."""
    materialized = materialize(restored)
    if corrupt_file := materialized.filter("NOT is_intact").select(*_FILE_KEY).first():
        raise ConstraintError(
            f"the archive does not restore {corrupt_file.path} of crawl {corrupt_file.crawl_no}"
        )
    return materialized.drop("is_intact")


def restore_folder(store: Store, crawl_no: int, folder: str) -> int:
    """Verify all files of one crawl, then write them to ``folder`` and return the file count."""
    files = verify_restored_files(
        restore_files(store, crawl_no).select(*_FILE_KEY, "content", "is_intact")
    )
    if (
        unsafe_file := files.filter(f"NOT {is_safe_relative_path('path')}")
        .select("path")
        .first()
    ):
        raise ConstraintError(f"{unsafe_file.path} names no file inside a folder")
    return write_lines(
        files.selectExpr("path AS file", "0 AS line_no", "content AS line"), folder
    ).count()


def find_corrupt_files(store: Store) -> DataFrame:
    """Return ``(path, crawl_no, n_lost_pieces, n_lost_bytes)`` for each file with missing or corrupt chunks.

    Each chunk is hashed once during the scan, however many files reference it. Files are not reassembled, and only
    digests are shuffled. An unreadable Parquet file fails the job with its name; once removed, its chunks count as missing.
    """
    chunk_refs = (
        store.read("files")
        .selectExpr(*_FILE_KEY, "posexplode(pieces) AS (place, piece)")
        .select("*", "piece.*")
    )
    flat_refs = chunk_refs.drop("piece")
    bad_digests = _find_missing_or_corrupt_digests(store)
    bad_refs = join_lookup(
        flat_refs,
        bad_digests,
        ["digest"],
        "semi",
        spread_by=[*_FILE_KEY, "place"],
        prefilter=True,
    )
    return bad_refs.groupBy(*_FILE_KEY).agg(
        *to_columns("count(*) AS n_lost_pieces", "sum(size) AS n_lost_bytes")
    )


def repair_archive(store: Store, crawl: Crawl) -> int:
    """Recover missing or corrupt chunks from a crawl's catalog files, commit, and return the number repaired.

    Chunks are content-addressed, so a recent download can repair files from older crawls regardless of their paths.
    """
    bad_digests = _find_missing_or_corrupt_digests(store)
    if bad_digests.isEmpty():
        return 0
    files = _chunk_files(
        crawl.read(catalog_files(crawl.listing)), store.properties["piece_bytes"]
    )
    candidates = files.selectExpr("*", "inline(cuts)").selectExpr(
        "digest", "substring(content, start, size) AS content"
    )
    replacements = (
        apply_bloom_filter(candidates, bad_digests, "digest")
        .distinct()
        .join(bad_digests, "digest", "semi")
    )
    n_repaired = store.upsert("pieces", replacements, ["digest"]).count()
    store.commit()
    return n_repaired


def expire_crawls(store: Store, keep_from: int) -> int:
    """Commit a version without the crawls before ``keep_from`` and the chunks that only they reference.

    Returns the total bytes of those chunks. Both tables are rewritten and no files are deleted: space is reclaimed
    once the store's unused folders are removed. Raises ``ValueError`` if the latest crawl would expire.
    """
    files = store.read("files").filter(F.col("crawl_no") >= keep_from)
    chunks = store.read("pieces")
    if files.isEmpty():
        raise ValueError(
            f"the archive has no crawl from number {keep_from} on, so nothing would be left"
        )
    chunk_sizes = chunks.selectExpr("digest", "length(content) AS size")
    unreferenced = materialize(
        chunk_sizes.join(_referenced_digests(files), "digest", "anti")
    )
    store.replace_all(files=files, pieces=chunks.join(unreferenced, "digest", "anti"))
    store.properties["kept_from"] = max(
        keep_from, store.properties.get("kept_from", keep_from)
    )
    store.commit()
    return unreferenced.selectExpr("coalesce(sum(size), 0)").first()[0]


def _chunk_files(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Deduplicate readable files by path and add ``cuts``, the ``digest``, ``start`` and ``size`` of each chunk."""
    readable = (
        files.select("path", "mtime", "content")
        .filter("content IS NOT NULL")
        .dropDuplicates(["path"])
    )
    chunked = readable.withColumn(
        "cuts", content_defined_chunks("content", chunk_bytes)
    )
    add_digest = "cut -> struct(unhex(sha2(substring(content, cut.start, cut.size), 256)) AS digest, cut.start, cut.size)"
    return materialize(
        chunked.withColumn("cuts", F.expr(f"transform(cuts, {add_digest})"))
    )


def _referenced_digests(files: DataFrame) -> DataFrame:
    return files.selectExpr("explode(pieces.digest) AS digest").distinct()


def _find_missing_or_corrupt_digests(store: Store) -> DataFrame:
    valid_digests = (
        store.read("pieces")
        .filter("unhex(sha2(content, 256)) = digest")
        .select("digest")
    )
    return materialize(
        _referenced_digests(store.read("files")).join(valid_digests, "digest", "anti")
    )


def _append(store: Store, table_name: str, df: DataFrame, key: str) -> None:
    store.upsert(table_name, df, [key], replacing=df.limit(0))
