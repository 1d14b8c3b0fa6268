SELECT resource_id, first_host AS host,
    'https://' || first_host || '/api/views/' || resource_id || '/rows.csv?accessType=DOWNLOAD&api_foundry=true' AS url,
    resource_id || '.csv' AS target, n_links, n_notebooks
FROM (
    SELECT resource_id, coalesce(first(host ORDER BY notebook_id, pos), 'data.velmarrow.example') AS first_host,
        count(*) AS n_links, count(DISTINCT notebook_id) AS n_notebooks
    FROM links
    WHERE resource_id IS NOT NULL
    GROUP BY resource_id
)
