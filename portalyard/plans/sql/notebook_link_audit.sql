SELECT notebook_id, pos, l.resource_id, host, domain, CASE
    WHEN f.resource_id IS NULL THEN if(l.resource_id IN (SELECT resource_id FROM changes), 'deleted', 'unknown')
    WHEN host <> lower(domain) THEN 'other_host'
    ELSE 'ok'
END AS status
FROM links AS l LEFT JOIN final_resources AS f ON f.resource_id = l.resource_id
WHERE l.resource_id IS NOT NULL
