SELECT path, record_no, cid, name, value
FROM cells JOIN header_columns USING (path, cid)
WHERE value IS NOT NULL
WINDOW own_column AS (PARTITION BY path, cid)
QUALIFY number IS NULL AND 20 * count(number) OVER own_column >= 19 * count(*) OVER own_column
