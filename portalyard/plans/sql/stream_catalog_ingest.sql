SELECT resource_id, path, domain, json ->> '$.resource.name' AS name,
    len(json -> '$.resource.columns_name[*]') AS n_columns,
    min(crawl_no) OVER (PARTITION BY resource_id) AS first_crawl, crawl_no AS last_crawl
FROM sightings
QUALIFY crawl_no = max(crawl_no) OVER (PARTITION BY resource_id)
