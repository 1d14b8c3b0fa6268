SELECT domain, resource_id, times[1] AS updated_at,
    (views ->> 'page_views_last_week')::BIGINT AS page_views_last_week,
    (views ->> 'page_views_last_month')::BIGINT AS page_views_last_month,
    (views ->> 'page_views_total')::BIGINT AS page_views_total
FROM (SELECT *, json -> '$.resource.page_views' AS views FROM envelope_times)
WHERE side = 'stored' AND json_type(views) = 'OBJECT'
