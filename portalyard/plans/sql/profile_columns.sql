SELECT path, table_name, list(cid ORDER BY cid) AS cids, list(name ORDER BY cid) AS names
FROM header_columns
WHERE profiled
GROUP BY ALL
