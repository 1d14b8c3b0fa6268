SELECT check_name, missing_key, count(*) AS n_children
FROM (
    SELECT 'resource_domain' AS check_name, domain AS missing_key FROM stored ANTI JOIN listings USING (domain)
    UNION ALL SELECT 'document_resource', resource_id FROM layout_docs ANTI JOIN stored USING (resource_id)
    UNION ALL SELECT 'dataset_resource', resource_id FROM datasets ANTI JOIN stored USING (resource_id)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
