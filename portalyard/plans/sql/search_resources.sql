WITH marked AS (
    SELECT resource_id, domain, list_transform(json ->> ['$.resource.name', '$.resource.description'], lambda text:
        array_to_string(list_transform(regexp_extract_all(text, '[\pL\pN\p{Co}]+|[^\pL\pN\p{Co}]+'),
            lambda run: if(strip_accents(lower(run)) = 'water', '<b>' || run || '</b>', run)), '')) AS both_texts
    FROM stored
)
SELECT resource_id, domain, both_texts[1] AS highlighted_name, both_texts[2] AS highlighted_description,
    len(list_filter(tokens, lambda token: token = 'water')) AS n_matches
FROM marked JOIN stored_documents USING (resource_id)
WHERE list_contains(tokens, 'water')
