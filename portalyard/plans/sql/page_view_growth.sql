WITH steps AS (
    SELECT domain, crawl_no, total - lag(total) OVER (PARTITION BY resource_id ORDER BY crawl_no) AS rise
    FROM (SELECT *, (json ->> '$.resource.page_views.page_views_total')::BIGINT AS total FROM sightings)
    WHERE total IS NOT NULL
)
SELECT domain, crawl_no, count(*) AS n_resources, count(*) FILTER (rise < 0) AS n_resets,
    sum(greatest(rise, 0))::BIGINT AS views_gained
FROM steps
WHERE rise IS NOT NULL
GROUP BY ALL
