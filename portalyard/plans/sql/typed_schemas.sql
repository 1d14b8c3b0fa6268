SELECT resource_id, list({
    'name': field_name,
    'type': CASE data_type
        WHEN 'Number' THEN 'bigint' WHEN 'Date' THEN 'timestamp_ntz' WHEN 'Calendar date' THEN 'date' ELSE 'string'
    END,
    'comment': description} ORDER BY field_number) AS fields
FROM stored_columns
GROUP BY resource_id
