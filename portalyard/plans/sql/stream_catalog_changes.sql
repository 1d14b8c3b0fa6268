SELECT resource_id, domain, json ->> '$.resource.name' AS name, json ->> '$.resource.description' AS description,
    coalesce(len(json -> '$.resource.columns_name[*]'), 0) AS n_columns, change_id AS last_change_id
FROM final_resources
