WITH fragments(fragment, key_label, name_label) AS (
    VALUES ('district', 'district code', 'district name'), ('class', 'class code', 'class name'),
        ('firm', 'licence no', 'firm name')
),
votes AS (
    SELECT *, count(*) OVER (PARTITION BY portal, fragment, key_value, vote) AS n_alike
    FROM (
        SELECT portal, fragment, path, row_values[list_position(labels, key_label)] AS key_value,
            row_values[list_position(labels, name_label)] AS vote
        FROM data_rows JOIN fragments ON list_has_all(labels, [key_label, name_label])
    )
    WHERE key_value IS NOT NULL AND vote IS NOT NULL
)
SELECT portal, fragment, key_value, first(vote ORDER BY n_alike DESC, vote) AS name, count(*) AS n_votes,
    max(n_alike) AS n_agreeing, count(DISTINCT vote) AS n_variants, count(DISTINCT path) AS n_datasets
FROM votes
GROUP BY ALL
