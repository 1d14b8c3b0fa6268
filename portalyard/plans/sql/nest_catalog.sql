WITH nested AS (
    SELECT resource_id, list(struct_pack(field_number, field_name, data_type, name, description)
        ORDER BY field_number) AS own_columns
    FROM stored_columns
    GROUP BY resource_id
),
paged AS (
    SELECT domain, resource_id, json ->> '$.resource.name' AS name, coalesce(own_columns, []) AS own_columns,
        (row_number() OVER (PARTITION BY domain ORDER BY resource_id) - 1) // 1000 AS page_no
    FROM stored LEFT JOIN nested USING (resource_id)
)
SELECT domain, coalesce(page_no, 0) AS page_no,
    coalesce(list({'resource_id': resource_id, 'name': name, 'columns': own_columns} ORDER BY resource_id)
        FILTER (resource_id IS NOT NULL), []) AS resources
FROM paged FULL JOIN (SELECT DISTINCT domain FROM listings) USING (domain)
WHERE domain IS NOT NULL
GROUP BY ALL
