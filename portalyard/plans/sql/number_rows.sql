SELECT *, row_number() OVER (ORDER BY path, record_no) - 1 AS i
FROM (SELECT DISTINCT path, record_no FROM dataset_records)
