SELECT resource_id,
    len(json -> '$.resource.columns_name[*]') AS n_names,
    len(json -> '$.resource.columns_field_name[*]') AS n_field_names,
    len(json -> '$.resource.columns_datatype[*]') AS n_types,
    len(json -> '$.resource.columns_description[*]') AS n_descriptions,
    least(n_names, n_field_names, n_types, n_descriptions) AS n_complete,
    greatest(n_names, n_field_names, n_types, n_descriptions) > n_complete AS ragged
FROM stored
WHERE n_names > 0 OR n_field_names > 0
