WITH facts AS (
    SELECT path, record_no, cid, class, n_rows, count(*) OVER (PARTITION BY path, cid, class) AS n
    FROM cells JOIN datasets USING (path)
    QUALIFY n >= 5 AND n < n_rows
),
conditions AS (
    SELECT *, count(*) OVER (PARTITION BY path, condition_cids, condition_classes) AS n_condition
    FROM (
        SELECT path, record_no, [cid] AS condition_cids, [class] AS condition_classes FROM facts
        UNION ALL
        SELECT path, record_no, [a.cid, b.cid], [a.class, b.class]
        FROM facts AS a JOIN facts AS b USING (path, record_no)
        WHERE a.cid < b.cid
    )
),
rules AS (
    SELECT path, condition_cids, condition_classes, cid, class AS cell_class, n_condition, count(*) AS n_both, n_rows
    FROM conditions JOIN facts USING (path, record_no)
    WHERE NOT list_contains(condition_cids, cid) AND 100 * n < 90 * n_rows
    GROUP BY ALL
    HAVING n_both >= 5 AND 100 * n_both >= 95 * n_condition
)
SELECT rules.*, n_both / n_rows AS support, n_both / n_condition AS confidence
FROM rules
WHERE len(condition_cids) = 1 OR NOT EXISTS (
    FROM rules AS short
    WHERE (short.path, short.cid, short.cell_class) = (rules.path, rules.cid, rules.cell_class)
        AND short.condition_classes
            = [rules.condition_classes[list_position(rules.condition_cids, short.condition_cids[1])]]
)
