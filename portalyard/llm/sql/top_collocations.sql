WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS t(piece)
),
totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL
),
occurrences AS (
    SELECT lang, unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS words
    FROM pieces, range(1, 6) AS t(size)
),
counts AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS a
    FROM occurrences
    GROUP BY ALL
    HAVING a >= 100
),
scored AS (
    SELECT whole.lang, whole.phrase, whole.a, head.a AS l, tail.a AS r, n,
        (1000::HUGEINT * whole.a * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM counts AS whole
    JOIN totals USING (lang)
    JOIN range(1, 5) AS t(cut) ON cut < len(whole.words)
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    WHERE NOT EXISTS (
        FROM counts AS longer
        WHERE longer.lang = whole.lang AND longer.a >= whole.a AND longer.phrase <> whole.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || whole.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored
QUALIFY rank <= 2000
