WITH uses AS (
    SELECT lower(trim(field_name, ' ')) AS label, resource_id, domain, data_type,
        count(data_type) OVER (PARTITION BY lower(trim(field_name, ' ')), data_type) AS n_of_type
    FROM stored_columns
)
SELECT label AS field_name, count(*) AS n_columns, count(DISTINCT resource_id) AS n_resources,
    count(DISTINCT domain) AS n_domains, count(DISTINCT data_type) AS n_types,
    first(data_type ORDER BY n_of_type DESC, data_type) AS main_type
FROM uses
WHERE label <> ''
GROUP BY label
HAVING n_resources >= 2
