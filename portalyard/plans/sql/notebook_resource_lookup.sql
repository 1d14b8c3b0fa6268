SELECT DISTINCT notebook_id, resource_id, json ->> '$.resource.name' AS name,
    coalesce(json ->> '$.resource.columns_field_name[*]', []) AS columns_field_name,
    len(columns_field_name) AS n_columns
FROM links JOIN stored USING (resource_id)
WHERE domain = 'data.velmarrow.example'
