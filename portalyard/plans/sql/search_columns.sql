SELECT resource_id, field_number, resource_name, field_name, name AS column_name, description,
    array_to_string(list_transform(regexp_extract_all(description, '[\pL\pN\p{Co}]+|[^\pL\pN\p{Co}]+'),
        lambda run: if(strip_accents(lower(run)) = 'sqft', '<b>' || run || '</b>', run)), '') AS highlighted
FROM stored_columns
WHERE highlighted <> description
