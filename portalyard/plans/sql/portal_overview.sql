WITH widths AS (
    SELECT resource_id, count(*) AS width, count(*) FILTER (trim(description, ' ') <> '') AS described
    FROM stored_columns
    GROUP BY ALL
)
SELECT domain, count(*) AS n_resources, count(width) AS n_tabular,
    coalesce(sum(width), 0)::BIGINT AS n_columns, coalesce(sum(described), 0)::BIGINT AS n_described,
    coalesce(sum((json ->> '$.resource.page_views.page_views_total')::BIGINT), 0)::BIGINT AS total_views,
    max(times[1]) AS last_updated_at
FROM envelope_times LEFT JOIN widths USING (resource_id)
WHERE side = 'stored'
GROUP BY domain
