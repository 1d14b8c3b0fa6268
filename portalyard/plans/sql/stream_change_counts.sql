SELECT domain, date_trunc('day', changed_at)::TIMESTAMP AS day_start, count(*) AS n_changes,
    count(*) FILTER (change_type = 'insert') AS n_inserts,
    count(*) FILTER (change_type = 'update') AS n_updates,
    count(*) FILTER (change_type = 'delete') AS n_deletes
FROM changes
GROUP BY ALL
