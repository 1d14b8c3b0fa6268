WITH typed AS (
    SELECT path, cid, CASE data_type
        WHEN 'Number' THEN 'double' WHEN 'Calendar date' THEN 'date' WHEN 'Date' THEN 'timestamp_ntz' ELSE 'string'
    END AS column_type
    FROM matched_columns SEMI JOIN stored USING (resource_id)
),
converted AS (
    SELECT path, cid, column_type, record_no, value,
        if(column_type = 'double', number, NULL) AS as_number,
        CASE column_type WHEN 'date' THEN day WHEN 'timestamp_ntz' THEN time END AS as_time,
        value IS NOT NULL AND column_type <> 'string' AND as_number IS NULL AND as_time IS NULL AS failed
    FROM typed LEFT JOIN cells USING (path, cid)
)
SELECT path, cid, column_type, count(value) FILTER (loaded) AS n_loaded, count(*) FILTER (failed) AS n_failed,
    max(as_number) FILTER (loaded) AS max_number, max(as_time) FILTER (loaded) AS max_time
FROM (SELECT *, NOT bool_or(failed) OVER (PARTITION BY path, record_no) AS loaded FROM converted)
GROUP BY ALL
