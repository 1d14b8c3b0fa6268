SELECT 'resource' AS relation, unnest(['resource_id', 'resource']) AS column_name, count(*) AS n_rows,
    count(*) - unnest([count(resource_id), count(json ->> '$.resource')]) AS n_null
FROM current_entries
UNION ALL
SELECT 'column', unnest(['data_type', 'name', 'description']), count(*),
    count(*) - unnest([count(data_type), count(name), count(description)])
FROM envelope_columns
WHERE is_catalog
