SELECT resource_id,
    count(change_id) FILTER (change_type <> 'delete') OVER in_order AS version_no,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, domain, json ->> '$.resource.name' AS name
FROM (FROM stored UNION ALL BY NAME FROM changes)
WINDOW in_order AS (PARTITION BY resource_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY change_type IS DISTINCT FROM 'delete'
