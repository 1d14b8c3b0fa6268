WITH payloads AS (
    SELECT domain, path
    FROM listings JOIN files ON split_part(path, '/', -1) = domain || '.json'
    WHERE count > 0 AND is_current AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY mtime DESC, path) = 1
),
loaded AS (
    SELECT path, pos
    FROM file_entries SEMI JOIN payloads USING (path)
    WHERE is_current AND resource_id IS NOT NULL AND (domain IS NULL OR domain IN (SELECT domain FROM payloads))
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY path, pos) = 1
)
SELECT resource_id, field_number, domain, resource_name, field_name, data_type, name, description
FROM envelope_columns SEMI JOIN loaded USING (path, pos)
WHERE in_all_arrays AND data_type IS NOT NULL AND name IS NOT NULL AND description IS NOT NULL
