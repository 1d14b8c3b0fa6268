SELECT path, mtime,
    CASE
        WHEN NOT is_catalog THEN 'ignored'
        WHEN content IS NULL THEN 'unreadable'
        WHEN octet_length(content) = 0 THEN 'empty'
        WHEN try(decode(content)) IS NULL THEN 'bad_encoding'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
        ELSE 'ok'
    END AS status,
    if(is_catalog, octet_length(content), NULL) AS n_bytes,
    if(is_catalog, upper(sha1(content)), NULL) AS checksum,
    if(status = 'ok', json_array_length(document, '$.results'), NULL)::BIGINT AS n_entries
FROM files
WHERE is_current
