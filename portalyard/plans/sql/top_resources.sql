WITH listed AS (
    SELECT DISTINCT unnest(json ->> '$.classification.categories[*]') AS category, resource_id, domain,
        json ->> '$.resource.name' AS name, (json ->> '$.resource.page_views.page_views_last_month')::BIGINT AS views
    FROM stored
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY views DESC, resource_id) AS rank,
    resource_id, domain, name, views, views / nullif(sum(views) OVER (PARTITION BY category), 0) AS share
FROM listed
WHERE category IS NOT NULL AND views IS NOT NULL
QUALIFY rank <= 10
