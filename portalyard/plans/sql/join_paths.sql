WITH RECURSIVE walks AS (
    SELECT first(path ORDER BY n_rows DESC, path) AS start_path, start_path AS path, 0 AS hops, count(*) AS n_datasets
    FROM datasets
    GROUP BY portal
    UNION
    SELECT start_path, linked, hops + 1, n_datasets FROM walks JOIN dataset_links USING (path) WHERE hops < n_datasets
),
nearest AS (SELECT path, start_path, min(hops) AS hops FROM walks GROUP BY ALL)
SELECT n.path, n.start_path, n.hops, min(nearer.path) AS via_path
FROM nearest AS n
LEFT JOIN dataset_links AS l ON l.path = n.path
LEFT JOIN nearest AS nearer ON nearer.path = l.linked AND nearer.hops = n.hops - 1
GROUP BY ALL
