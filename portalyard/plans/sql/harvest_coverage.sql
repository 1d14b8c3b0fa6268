WITH announced AS (
    SELECT domain, count AS listed_count FROM listings
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY list_id DESC, pos DESC) = 1
),
counted AS (
    SELECT domain, listed_count, count(pos) AS n_entries, count(DISTINCT resource_id) AS n_ids
    FROM announced FULL JOIN current_entries USING (domain)
    WHERE domain IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(['short', 'complete', 'surplus'][sign(n_ids - listed_count) + 2], 'unknown') AS status FROM counted
