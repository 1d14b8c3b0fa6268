SELECT path, resource_id, table_name, len(names) AS n_columns, n_rows,
    count(*) FILTER (fields IS NULL) AS n_malformed, count(*) FILTER (len(fields) <> len(names)) AS n_ragged
FROM datasets JOIN records USING (path)
WHERE record_no >= 0
GROUP BY ALL
