WITH compared AS (SELECT resource_id, path, pos FROM sightings SEMI JOIN stored USING (resource_id) WHERE is_current),
named AS (
    SELECT side, resource_id, field_name, data_type, field_number
    FROM envelope_columns AS c JOIN compared USING (resource_id)
    WHERE field_name IS NOT NULL AND (side = 'stored' OR c.path = compared.path AND c.pos = compared.pos)
    QUALIFY row_number() OVER (PARTITION BY side, resource_id, field_name ORDER BY field_number) = 1
)
SELECT resource_id, field_name,
    CASE WHEN a.side IS NULL THEN 'added' WHEN b.side IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
    a.data_type AS old_type, b.data_type AS new_type, a.field_number AS old_number, b.field_number AS new_number
FROM (FROM named WHERE side = 'stored') AS a
FULL JOIN (FROM named WHERE side = 'crawled') AS b USING (resource_id, field_name)
WHERE change <> 'retyped' OR old_type IS DISTINCT FROM new_type
