SELECT path, record_no, cid, name, cell
FROM cells JOIN header_columns USING (path, cid)
QUALIFY dense_rank() OVER (PARTITION BY path ORDER BY record_no) <= 3
