WITH counted AS (
    SELECT path, record_no, a.cid AS determinant_cid, a.value AS key, b.cid, b.value AS old_value,
        count(*) OVER (PARTITION BY path, a.cid, b.cid, a.value, b.value) AS n_alike,
        2 * n_alike > count(*) OVER (PARTITION BY path, a.cid, b.cid, a.value) AS has_majority,
        count(*) OVER (PARTITION BY path, a.cid, b.cid, b.value) AS n_value
    FROM cells AS a JOIN cells AS b USING (path, record_no)
    WHERE a.cid <> b.cid AND a.value IS NOT NULL
),
judged AS (
    SELECT *,
        max(old_value) FILTER (has_majority) OVER own_group AS new_value, max(n_alike) OVER own_group AS n_agreeing
    FROM counted
    WINDOW pair AS (PARTITION BY path, determinant_cid, cid),
        own_group AS (PARTITION BY path, determinant_cid, cid, key)
    QUALIFY count(*) OVER pair >= 5 * count(DISTINCT key) OVER pair
        AND 100 * count_if(has_majority) OVER pair >= 95 * count(*) OVER pair
        AND 2 * max(n_value) OVER pair <= count(*) OVER pair
)
SELECT path, record_no, cid, old_value, new_value, determinant_cid, n_agreeing
FROM (SELECT *, lower(old_value) AS a, lower(new_value) AS b FROM judged WHERE NOT has_majority)
WHERE b IS NOT NULL AND (
    a IS NULL
    OR list_contains(list_transform(range(len(a) + 1), lambda cut: a[:cut] || a[cut + 2:]), b)
    OR list_contains(list_transform(range(len(b) + 1), lambda cut: b[:cut] || b[cut + 2:]), a)
)
QUALIFY row_number() OVER (PARTITION BY path, record_no, cid ORDER BY n_agreeing DESC, determinant_cid) = 1
