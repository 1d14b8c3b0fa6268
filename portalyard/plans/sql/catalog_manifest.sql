SELECT domain, count AS resource_count,
    'https://catalog.example/api/catalog/v1?domains=' || domain || '&offset=0&limit=' || count AS url,
    domain || '/' || domain || '.json' AS target
FROM listings
WHERE domain <> '' AND count > 0
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY list_id DESC, pos DESC) = 1
