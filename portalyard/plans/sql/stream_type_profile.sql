SELECT path, cid,
    count(*) FILTER (class = 'null') AS n_null, count(*) FILTER (class = 'integer') AS n_integer,
    count(*) FILTER (class = 'real') AS n_real, count(*) FILTER (class = 'text') AS n_text
FROM header_columns LEFT JOIN cells USING (path, cid)
WHERE profiled
GROUP BY ALL
