SELECT request_id, resource_id, change_id, changed_at
FROM changes
JOIN (SELECT change_id, tokens FROM texts WHERE side = 'changed' AND field = 'document') USING (change_id)
JOIN requests ON len(wanted) > 0 AND list_has_all(tokens, wanted) AND NOT list_has_any(tokens, excluded)
WHERE change_type <> 'delete'
QUALIFY row_number() OVER (PARTITION BY request_id, resource_id ORDER BY changed_at, change_id) = 1
