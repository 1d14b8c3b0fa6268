SELECT domain, resource_id, json ->> 'permalink' AS permalink,
    r ->> 'name' AS name, r ->> 'id' AS id, r ->> 'description' AS description,
    r ->> 'attribution' AS attribution, r ->> 'attribution_link' AS attribution_link, r ->> 'type' AS type,
    r ->> 'lens_view_type' AS lens_view_type, r ->> 'lens_display_type' AS lens_display_type,
    r ->> 'blob_mime_type' AS blob_mime_type,
    times[1] AS updated_at, times[2] AS created_at, times[3] AS metadata_updated_at, times[4] AS data_updated_at
FROM (SELECT *, json -> 'resource' AS r FROM envelope_times)
WHERE side = 'stored' AND json_type(r) = 'OBJECT'
