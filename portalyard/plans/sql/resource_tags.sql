SELECT resource_id, (place - 1)::SMALLINT AS domain_tag_ordinal, domain_tag
FROM stored, unnest(json ->> '$.classification.domain_tags[*]') WITH ORDINALITY AS t(domain_tag, place)
