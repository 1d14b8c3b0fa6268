WITH versions AS (
    SELECT * EXCLUDE (json), CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?') THEN try_cast(text AS TIMESTAMP)
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS version
    FROM (
        SELECT *, json ->> '$.resource.updatedAt' AS text
        FROM (FROM changes WHERE change_type <> 'delete' UNION ALL BY NAME FROM file_entries WHERE is_catalog)
    )
),
met AS (
    SELECT c.change_id, c.resource_id, s.path, s.crawl_no, s.mtime - floor(epoch(c.changed_at))::BIGINT AS lag_seconds,
        coalesce(s.version >= c.version, false) AS shows
    FROM versions AS c
    LEFT JOIN versions AS s
        ON s.resource_id = c.resource_id AND s.mtime - floor(epoch(c.changed_at)) BETWEEN 0 AND 30 * 86400
    WHERE c.change_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.change_id ORDER BY shows DESC, s.mtime, s.crawl_no, s.path) = 1
)
SELECT change_id, resource_id, if(shows, 'seen', if(path IS NULL, 'uncrawled', 'unconfirmed')) AS status,
    if(shows, path, NULL) AS path, if(shows, crawl_no, NULL) AS crawl_no, if(shows, lag_seconds, NULL) AS lag_seconds
FROM met
