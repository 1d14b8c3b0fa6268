WITH considered AS (
    SELECT path, record_no, cid, value FROM cells JOIN header_columns USING (path, cid) WHERE profiled
),
identifying AS (
    SELECT path, a.cid AS cid_a, b.cid AS cid_b, count(*) AS n_rows
    FROM considered AS a JOIN considered AS b USING (path, record_no)
    WHERE a.cid <= b.cid
    GROUP BY ALL
    HAVING count(*) >= 2 AND count(DISTINCT [a.value, b.value]) FILTER (a.value || b.value IS NOT NULL) = count(*)
)
SELECT path, concat_ws(',', cid_a, nullif(cid_b, cid_a)) AS cids, n_rows
FROM identifying AS pair
WHERE cid_a = cid_b OR NOT EXISTS (
    FROM identifying AS one
    WHERE one.path = pair.path AND one.cid_a = one.cid_b AND one.cid_a IN (pair.cid_a, pair.cid_b)
)
