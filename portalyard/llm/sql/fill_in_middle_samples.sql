WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n,
        list_transform([1, 9, 17, 25], lambda start: ('0x' || sha256(concat('1:', doc_id))[start:start + 7])::BIGINT)
            AS draws
    FROM documents
),
parts AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        array_to_string(units[:cuts[1]], '') AS prefix,
        array_to_string(units[cuts[1] + 1:cuts[2]], '') AS middle,
        array_to_string(units[cuts[2] + 1:], '') AS suffix,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, len(prefix)) AS prefix_chars, if(form = 'plain', NULL, len(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
