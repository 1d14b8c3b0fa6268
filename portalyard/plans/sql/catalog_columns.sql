SELECT resource_id, field_number, field_name, data_type, name, description FROM stored_columns
