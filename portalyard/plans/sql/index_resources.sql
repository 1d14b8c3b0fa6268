SELECT resource_id, field, term, positions
FROM postings
WHERE side = 'stored' AND field_number IS NULL AND field <> 'document'
