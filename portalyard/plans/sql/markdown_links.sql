SELECT notebook_id, pos, label, url, resource_id FROM links
