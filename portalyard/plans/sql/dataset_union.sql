WITH series AS (
    SELECT path, min(path) OVER alike AS series_path
    FROM datasets
    WHERE names[1] IS DISTINCT FROM '{'
    WINDOW alike AS (PARTITION BY portal, labels)
    QUALIFY count(*) OVER alike > 1
)
SELECT min(path) AS path, first(record_no ORDER BY path, record_no) AS record_no, series_path, row_values,
    count(DISTINCT path) AS n_datasets, count(*) AS n_rows
FROM data_rows JOIN series USING (path)
GROUP BY series_path, row_values
