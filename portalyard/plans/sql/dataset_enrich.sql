WITH registers AS (
    SELECT path, count(*) AS n_rows FROM parcel_rows GROUP BY path HAVING count(DISTINCT parcel_id) = count(*)
),
registered AS (
    SELECT portal, parcel_id, path AS match_path, record_no AS match_record_no, row_values AS match_values
    FROM parcel_rows JOIN registers USING (path)
    QUALIFY row_number() OVER (PARTITION BY portal, parcel_id ORDER BY n_rows DESC, path) = 1
)
SELECT path, record_no, parcel_id, match_path, match_record_no, match_values
FROM parcel_rows ANTI JOIN registers USING (path) LEFT JOIN registered USING (portal, parcel_id)
