WITH RECURSIVE nodes AS (
    SELECT domain, crawl_no, '$' AS json_path, coalesce(json, 'null') AS json FROM file_entries WHERE is_catalog
    UNION ALL
    SELECT domain, crawl_no, json_path || if(json_type(nodes.json) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM nodes, json_each(nodes.json) AS child
    WHERE json_type(nodes.json) IN ('ARRAY', 'OBJECT')
),
shapes AS (
    SELECT [domain] AS portal, crawl_no, json_path, count(*) AS n,
        list_sort(list(DISTINCT CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END)) AS types
    FROM (SELECT *, coalesce(json_type(json), 'NULL') AS type FROM nodes)
    GROUP BY ALL
),
steps AS (
    SELECT portal, lag(crawl_no) OVER (PARTITION BY portal ORDER BY crawl_no) AS old_crawl_no, crawl_no
    FROM shapes WHERE json_path = '$'
    QUALIFY old_crawl_no IS NOT NULL
),
earlier AS (
    SELECT steps.*, json_path, types, n
    FROM steps JOIN shapes ON steps.portal = shapes.portal AND old_crawl_no = shapes.crawl_no
),
later AS (
    SELECT * FROM steps JOIN shapes USING (portal, crawl_no)
)
SELECT portal[1] AS domain, json_path, old_crawl_no, crawl_no,
    CASE WHEN earlier.n IS NULL THEN 'appeared' WHEN later.n IS NULL THEN 'vanished' ELSE 'retyped' END AS change,
    coalesce(earlier.types, []) AS old_types, coalesce(later.types, []) AS new_types,
    coalesce(earlier.n, 0) AS n_old_values, coalesce(later.n, 0) AS n_new_values,
    NOT old_types <@ ['null'] AND (new_types <@ ['null'] OR NOT new_types <@ (old_types || ['null'])) AS is_breaking
FROM earlier FULL JOIN later USING (portal, json_path, old_crawl_no, crawl_no)
WHERE old_types <> new_types
