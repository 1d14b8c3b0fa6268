SELECT request_id, resource_id, len(list_filter(tokens, lambda token: list_contains(wanted, token))) AS n_matches
FROM requests JOIN stored_documents
    ON len(wanted) > 0 AND list_has_all(tokens, wanted) AND NOT list_has_any(tokens, excluded)
