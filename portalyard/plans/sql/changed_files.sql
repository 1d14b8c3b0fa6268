WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY crawl_no DESC) AS age FROM files)
SELECT path, a.mtime AS old_mtime, b.mtime AS new_mtime,
    coalesce(b.mtime > coalesce(a.mtime, 0), false) AS needs_read,
    CASE
        WHEN a.mtime IS NULL THEN 'added'
        WHEN b.mtime IS NULL THEN 'gone'
        WHEN a.content IS NULL OR b.content IS NULL THEN 'unreadable'
        WHEN a.content = b.content THEN 'same'
        ELSE 'rewritten'
    END AS change
FROM (FROM aged WHERE age = 2 AND is_catalog) AS a FULL JOIN (FROM aged WHERE age = 1 AND is_catalog) AS b USING (path)
