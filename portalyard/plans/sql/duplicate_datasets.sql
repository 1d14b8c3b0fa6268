SELECT path, min(path) OVER same AS group_path, count(*) OVER same AS group_size, len(content) AS n_rows
FROM (
    SELECT path, labels, list(row_values ORDER BY row_values) AS content
    FROM data_rows
    WHERE names[1] IS DISTINCT FROM '{'
    GROUP BY ALL
)
WINDOW same AS (PARTITION BY labels, content)
QUALIFY group_size > 1
