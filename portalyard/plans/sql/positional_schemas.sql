SELECT resource_id, list(
    {'name': concat('f_', field_number, '_', field_name), 'type': 'string', 'comment': description}
    ORDER BY field_number) AS fields
FROM stored_columns
GROUP BY resource_id
