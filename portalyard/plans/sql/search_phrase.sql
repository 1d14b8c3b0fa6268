WITH found AS (
    SELECT request_id, resource_id, field_number,
        list_filter(range(len(tokens)), lambda start: tokens[start + 1:start + len(wanted)] = wanted) AS starts
    FROM requests JOIN texts ON len(wanted) >= 2 AND list_has_all(tokens, wanted)
    WHERE side = 'stored' AND field = 'description' AND field_number IS NOT NULL
)
SELECT request_id, resource_id, field_number, len(starts) AS n_matches, starts[1] AS first_position
FROM found
WHERE len(starts) > 0
