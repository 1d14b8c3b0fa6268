SELECT path, cid, field_number, name AS header_name, field_name,
    CASE WHEN field_number IS NULL THEN 'undeclared' WHEN field_number = cid + 1 THEN 'in_place' ELSE 'moved' END
        AS status
FROM matched_columns SEMI JOIN stored USING (resource_id)
UNION ALL
SELECT path, NULL, field_number, NULL, field_name, 'missing'
FROM (SELECT d.path, field_number, field_name FROM datasets AS d JOIN stored_columns USING (resource_id))
ANTI JOIN matched_columns USING (path, field_number)
