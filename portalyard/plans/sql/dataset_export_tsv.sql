SELECT path, record_no, array_to_string(list_transform(cells, lambda cell:
    if(regexp_matches(cell, '^$|[\t"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
), chr(9)) AS line
FROM (SELECT path, record_no, cells FROM data_rows UNION ALL SELECT path, 0, names FROM datasets)
