SELECT relation, key_value, count(*) AS n
FROM (
    SELECT 'domain' AS relation, domain AS key_value FROM listings
    UNION ALL SELECT 'resource', resource_id FROM current_entries
    UNION ALL SELECT 'column', resource_id || ':' || field_number FROM envelope_columns WHERE is_catalog
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
