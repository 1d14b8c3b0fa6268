WITH versions AS (
    SELECT path, list(
        {'mtime': mtime, 'blob_checksum': upper(sha1(content)), 'n_bytes': octet_length(content), 'crawl_no': crawl_no}
        ORDER BY crawl_no) AS seen
    FROM files
    WHERE is_catalog AND content IS NOT NULL AND mtime > 0
    GROUP BY path
)
SELECT path, unnest(list_reduce(seen, lambda kept, next:
    if(next.mtime > kept.mtime AND next.blob_checksum <> kept.blob_checksum, next, kept)))
FROM versions
