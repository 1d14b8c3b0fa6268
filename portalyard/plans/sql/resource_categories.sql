SELECT resource_id, (place - 1)::SMALLINT AS category_ordinal, category
FROM stored, unnest(json ->> '$.classification.categories[*]') WITH ORDINALITY AS t(category, place)
