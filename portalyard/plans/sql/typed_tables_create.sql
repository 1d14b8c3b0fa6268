WITH declared AS (
    SELECT resource_id, count(*) AS width, max(length(field_name)) AS longest, list(CASE data_type
        WHEN 'Number' THEN 'bigint' WHEN 'Date' THEN 'timestamp_ntz' WHEN 'Calendar date' THEN 'date' ELSE 'string'
    END ORDER BY field_number) AS types
    FROM stored_columns
    GROUP BY resource_id
)
SELECT resource_id, coalesce(r.schema_name, 'default') AS schema_name,
    'r_' || replace(resource_id, '-', '_') AS table_name, coalesce(width, 0) AS n_columns,
    CASE WHEN width IS NULL THEN 'no_columns' WHEN longest >= 100 THEN 'long_field_name' ELSE 'eligible' END AS status,
    if(status = 'eligible', types, NULL) AS column_types
FROM stored LEFT JOIN schema_routes AS r USING (domain) LEFT JOIN declared USING (resource_id)
