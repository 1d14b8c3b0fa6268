WITH observed AS (
    SELECT path, cid, CASE count(value)
        WHEN 0 THEN 'empty' WHEN count(whole) THEN 'integer' WHEN count(number) THEN 'real'
        WHEN count(day) THEN 'date' WHEN count(time) THEN 'timestamp' ELSE 'text'
    END AS observed_type, data_type AS declared_type
    FROM matched_columns LEFT JOIN cells USING (path, cid)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN declared_type = 'Number' THEN observed_type IN ('empty', 'integer')
    WHEN declared_type = 'Calendar date' THEN observed_type IN ('empty', 'date')
    WHEN declared_type = 'Date' THEN observed_type IN ('empty', 'timestamp')
    WHEN declared_type IS NOT NULL THEN true
END AS fits
FROM observed
