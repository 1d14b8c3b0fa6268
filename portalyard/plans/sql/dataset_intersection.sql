SELECT portal, parcel_id, count(DISTINCT path) AS n_datasets, count(*) AS n_rows,
    list(DISTINCT path ORDER BY path) AS paths
FROM parcel_rows
WHERE parcel_id IS NOT NULL
GROUP BY ALL
HAVING n_datasets >= 2
