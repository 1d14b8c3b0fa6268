WITH RECURSIVE nodes AS (
    SELECT domain, path, pos, '$' AS json_path, coalesce(json, 'null') AS json FROM current_entries
    UNION ALL
    SELECT domain, nodes.path, pos,
        json_path || if(json_type(nodes.json) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM nodes, json_each(nodes.json) AS child
    WHERE json_type(nodes.json) IN ('ARRAY', 'OBJECT')
)
SELECT domain, json_path,
    CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
    count(*) AS n_values, count(DISTINCT (path, pos)) AS n_entries
FROM (SELECT *, coalesce(json_type(json), 'NULL') AS type FROM nodes)
GROUP BY ALL
