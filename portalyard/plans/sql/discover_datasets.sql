SELECT path, portal, resource_id, table_name, delimiter, names FROM datasets
