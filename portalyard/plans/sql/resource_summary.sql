SELECT resource_id, domain AS resource_domain,
    date_trunc('second', times[1]) AS updated_at, date_trunc('second', times[2]) AS created_at,
    date_trunc('second', times[3]) AS metadata_updated_at, date_trunc('second', times[4]) AS data_updated_at,
    json ->> '$.resource.name' AS resource_name, json ->> '$.permalink' AS permalink
FROM envelope_times
WHERE is_catalog AND domain IS NOT NULL
