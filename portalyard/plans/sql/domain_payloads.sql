SELECT domain, path, mtime, upper(sha1(content)) AS blob_checksum
FROM listings JOIN files ON split_part(path, '/', -1) = domain || '.json'
WHERE count > 0 AND is_current AND content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY mtime DESC, path) = 1
