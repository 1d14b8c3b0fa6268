SELECT label, value, sum(count(*)) OVER (PARTITION BY label)::BIGINT AS n_values, count(*) AS approx_count
FROM cells
WHERE label <> '' AND value IS NOT NULL
GROUP BY label, value
QUALIFY 50 * approx_count >= n_values
