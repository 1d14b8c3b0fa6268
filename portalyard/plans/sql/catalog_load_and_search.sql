WITH loaded AS (
    SELECT path, pos FROM current_entries WHERE mtime > 0 AND resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY path, pos) = 1
)
SELECT resource_id, field_number, resource_name, field_name, name AS column_name, description,
    array_to_string(list_transform(regexp_extract_all(description, '[\pL\pN\p{Co}]+|[^\pL\pN\p{Co}]+'),
        lambda run: if(strip_accents(lower(run)) = 'water', '<b>' || run || '</b>', run)), '') AS highlighted
FROM envelope_columns SEMI JOIN loaded USING (path, pos)
WHERE data_type IS NOT NULL AND name IS NOT NULL AND highlighted <> description
ORDER BY resource_id, field_number
LIMIT 100
