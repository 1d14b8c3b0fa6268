WITH linked AS (
    SELECT resource_id, count(DISTINCT notebook_id) AS n_notebooks FROM links WHERE resource_id IS NOT NULL GROUP BY ALL
),
profiled AS (
    SELECT resource_id, path, n_rows, count(signature) AS n_signatures,
        first(signature ORDER BY n DESC, signature) AS top_signature, max(n) AS top_n
    FROM datasets LEFT JOIN signatures USING (path)
    GROUP BY ALL
)
SELECT resource_id, path, n_notebooks, n_rows, n_signatures, top_signature, top_n
FROM linked LEFT JOIN profiled USING (resource_id)
