SELECT *, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM (
    SELECT a.path AS path_a, a.cid AS cid_a, b.path AS path_b, b.cid AS cid_b,
        a.size AS n_a, b.size AS n_b, count(*) AS n_shared
    FROM value_counts AS a JOIN value_counts AS b USING (portal, value)
    WHERE a.path < b.path AND a.size >= 20 AND b.size >= 20
    GROUP BY ALL
)
WHERE jaccard >= 0.5
