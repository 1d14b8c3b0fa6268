WITH chosen AS (
    SELECT path, determinant_cid AS key_cid, list(dependent_cid ORDER BY dependent_cid) AS dependent_cids
    FROM dependencies
    WHERE n_violations = 0
    GROUP BY path, determinant_cid
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, determinant_cid) = 1
)
SELECT path, min(record_no) AS first_record_no, key_cid, key_value, dependent_cids, dependent_values, count(*) AS n_rows
FROM (
    SELECT *, row_values[key_cid + 1] AS key_value,
        list_transform(dependent_cids, lambda cid: row_values[cid + 1]) AS dependent_values
    FROM data_rows JOIN chosen USING (path)
)
GROUP BY ALL
