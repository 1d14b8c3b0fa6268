SELECT DISTINCT domain FROM file_entries WHERE is_catalog AND domain IS NOT NULL
