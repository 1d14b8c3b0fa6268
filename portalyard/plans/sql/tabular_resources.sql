SELECT DISTINCT resource_id, domain FROM stored_columns
