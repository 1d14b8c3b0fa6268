WITH RECURSIVE reachable AS (
    SELECT path AS origin, path FROM datasets
    UNION
    SELECT origin, linked FROM reachable JOIN dataset_links USING (path)
)
SELECT origin AS path, min(reachable.path) AS group_path, count(*) AS group_size FROM reachable GROUP BY origin
