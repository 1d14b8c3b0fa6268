SELECT resource_id, field_number, field, term, positions
FROM postings
WHERE side = 'stored' AND field_number IS NOT NULL
