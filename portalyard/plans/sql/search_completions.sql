WITH vocabulary AS (
    SELECT term, count(*) AS n_resources FROM postings WHERE side = 'stored' AND field = 'document' GROUP BY term
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY n_resources DESC, term) AS rank,
    term, n_resources
FROM requests JOIN vocabulary ON starts_with(term, wanted[-1])
QUALIFY rank <= 10
