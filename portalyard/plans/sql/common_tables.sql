-- The notions that the other files build on. DuckDB evaluates only those that a query uses.
WITH listings AS (
    SELECT list_id, pos - 1 AS pos, item ->> 'domain' AS domain, (item ->> 'count')::BIGINT AS count
    FROM domain_lists, unnest(try(body::JSON) -> '$.results[*]') WITH ORDINALITY AS t(item, pos)
),
files AS (
    SELECT DISTINCT
        *,
        try(decode(content)::JSON) AS document,
        crawl_no = max(crawl_no) OVER () AS is_current,
        path ILIKE '%.json' AND path NOT ILIKE '%metadata%'
            AND NOT regexp_matches(path, '(^|/)[a-z0-9]{4}-[a-z0-9]{4}\.(?i:json)$') AS is_catalog
    FROM crawl_files
),
file_entries AS (
    SELECT *, json ->> '$.resource.id' AS resource_id, json ->> '$.metadata.domain' AS domain
    FROM (
        SELECT path, crawl_no, mtime, is_current, is_catalog,
            unnest(items) AS json, generate_subscripts(items, 1) - 1 AS pos
        FROM (SELECT *, document -> '$.results[*]' AS items FROM files)
    )
),
current_entries AS (
    SELECT * FROM file_entries WHERE is_current AND is_catalog
),
sightings AS (
    SELECT * FROM file_entries WHERE is_catalog AND resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_no, resource_id ORDER BY path, pos) = 1
),
stored AS (
    SELECT resource_id, domain, try(envelope::JSON) AS json FROM stored_resources
),
changes AS (
    SELECT DISTINCT change_id, resource_id, domain, change_type,
        changed_at AT TIME ZONE 'UTC' AS changed_at, try(envelope::JSON) AS json
    FROM resource_changes
),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY changed_at DESC, change_id DESC) = 1
),
final_resources AS (
    SELECT resource_id, domain, json, change_id FROM last_changes WHERE change_type <> 'delete'
    UNION ALL
    SELECT *, NULL FROM stored ANTI JOIN last_changes USING (resource_id)
),
-- The envelopes of the stored catalog, of the catalog after all changes, and of the latest crawl's files.
envelopes AS (
    SELECT 'stored' AS side, * FROM stored
    UNION ALL BY NAME SELECT 'final' AS side, * FROM final_resources
    UNION ALL BY NAME SELECT 'crawled' AS side, * FROM file_entries WHERE is_current
),
envelope_columns AS (
    SELECT * EXCLUDE (field_names, types, names, descriptions),
        field_names[field_number] AS field_name, types[field_number] AS data_type,
        names[field_number] AS name, descriptions[field_number] AS description,
        field_number <= least(len(field_names), len(types), len(descriptions)) AS in_all_arrays
    FROM (
        SELECT *, generate_subscripts(names, 1) AS field_number
        FROM (
            SELECT * EXCLUDE (json),
                json ->> '$.resource.name' AS resource_name,
                json ->> '$.resource.columns_field_name[*]' AS field_names,
                json ->> '$.resource.columns_datatype[*]' AS types,
                json ->> '$.resource.columns_name[*]' AS names,
                json ->> '$.resource.columns_description[*]' AS descriptions
            FROM envelopes
        )
    )
),
stored_columns AS (
    SELECT * FROM envelope_columns WHERE side = 'stored'
),
envelope_times AS (
    SELECT *, list_transform(
        json ->> ['$.resource.updatedAt', '$.resource.createdAt', '$.resource.metadata_updated_at',
            '$.resource.data_updated_at'],
        lambda text: CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
                THEN try_cast(text AS TIMESTAMP)
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END) AS times
    FROM envelopes
),
-- Every searchable text with its tokens. A resource's own texts have no field_number.
texts AS (
    SELECT *, coalesce(regexp_extract_all(strip_accents(lower(text)), '[\pL\pN\p{Co}]+'), []) AS tokens
    FROM (
        SELECT side, resource_id, unnest(['name', 'description', 'document']) AS field,
            unnest([name, description, concat_ws(' ', name, description)]) AS text, change_id
        FROM (
            SELECT *, json ->> '$.resource.name' AS name, json ->> '$.resource.description' AS description
            FROM (FROM envelopes UNION ALL BY NAME SELECT 'changed' AS side, * FROM changes)
        )
        UNION ALL BY NAME
        SELECT side, resource_id, field_number, path, pos,
            unnest(['field_name', 'name', 'description']) AS field, unnest([field_name, name, description]) AS text
        FROM envelope_columns
    )
),
postings AS (
    SELECT side, resource_id, field_number, field, term, list(position ORDER BY position) AS positions
    FROM (SELECT *, unnest(tokens) AS term, generate_subscripts(tokens, 1) - 1 AS position FROM texts)
    WHERE side IN ('stored', 'final')
    GROUP BY ALL
),
stored_documents AS (
    SELECT resource_id, tokens FROM texts WHERE side = 'stored' AND field = 'document'
),
requests AS (
    SELECT request_id,
        coalesce(regexp_extract_all(strip_accents(lower(query_text)), '[\pL\pN\p{Co}]+'), []) AS wanted,
        coalesce(regexp_extract_all(strip_accents(lower(excluded_text)), '[\pL\pN\p{Co}]+'), []) AS excluded
    FROM search_requests
),
-- The distinct records of dataset files. The fields of a malformed record are null.
records AS (
    SELECT path, record_no, record_text, mark,
        CASE WHEN regexp_full_match(record_text || mark, '(' || field || mark || ')+') THEN list_transform(
            regexp_extract_all(record_text || mark, field || mark, 1),
            lambda raw: CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END)
        END AS fields
    FROM (
        SELECT DISTINCT *, if(path LIKE '%.tsv', chr(9), ',') AS mark,
            '("(?:[^"]|"")*"|[^"' || mark || '][^' || mark || ']*|)' AS field
        FROM dataset_records
        WHERE regexp_matches(path, '(^|/)[a-z0-9]{4}-[a-z0-9]{4}\.[ct]sv$')
    )
),
datasets AS (
    SELECT path, if(contains(path, '/'), split_part(path, '/', 1), '') AS portal, path[-13:-5] AS resource_id,
        'vsv_' || path[-13:-5] AS table_name, mark AS delimiter, fields AS names,
        list_transform(fields, lambda name: coalesce(lower(trim(name, ' ')), '')) AS labels,
        (SELECT count(fields) FROM records AS r WHERE r.path = header.path AND r.record_no > 0) AS n_rows
    FROM records AS header
    WHERE record_no = 0 AND fields IS NOT NULL
),
header_columns AS (
    SELECT *, cid < 10 AND name IS DISTINCT FROM '{' AS profiled
    FROM (
        SELECT path, portal, resource_id, table_name, n_rows,
            generate_subscripts(names, 1) - 1 AS cid, unnest(names) AS name, unnest(labels) AS label
        FROM datasets
    )
),
data_rows AS (
    SELECT path, portal, names, labels, record_no, len(fields) AS n_fields, list_resize(fields, len(names)) AS cells,
        list_transform(cells, lambda cell: nullif(trim(cell, ' '), '')) AS row_values
    FROM records JOIN datasets USING (path)
    WHERE record_no > 0 AND fields IS NOT NULL
),
cells AS (
    SELECT *,
        CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN value::DOUBLE END AS number,
        CASE WHEN number IS NOT NULL AND try_cast(value AS DECIMAL(38, 19)) % 1 = 0
            THEN try_cast(try_cast(value AS DECIMAL(38, 19)) AS BIGINT) END AS whole,
        CASE WHEN cell IS NULL THEN 'null' WHEN number IS NULL THEN 'text' WHEN whole IS NULL THEN 'real'
            ELSE 'integer' END AS class,
        CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') THEN try_cast(value AS TIMESTAMP) END AS day,
        CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(value AS TIMESTAMP) END AS time
    FROM (
        SELECT path, portal, record_no, generate_subscripts(cells, 1) - 1 AS cid,
            unnest(labels) AS label, unnest(cells) AS cell, unnest(row_values) AS value
        FROM data_rows
    )
),
signatures AS (
    SELECT path, signature, count(*) AS n
    FROM (
        SELECT path, record_no, string_agg(class, ',' ORDER BY cid) AS signature
        FROM cells JOIN header_columns USING (path, cid)
        WHERE profiled
        GROUP BY ALL
    )
    GROUP BY ALL
),
matched_columns AS (
    SELECT h.*, c.field_number, c.field_name, c.data_type
    FROM header_columns AS h
    LEFT JOIN stored_columns AS c
        ON c.resource_id = h.resource_id AND h.label IN (lower(trim(c.name, ' ')), lower(trim(c.field_name, ' ')))
    QUALIFY row_number() OVER (PARTITION BY h.path, h.cid ORDER BY c.field_number) = 1
),
value_counts AS (
    SELECT *, count(*) OVER (PARTITION BY path, cid) AS size, sum(n) OVER (PARTITION BY path, cid) AS n_filled
    FROM (SELECT portal, path, cid, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL)
    JOIN (SELECT path, n_rows FROM datasets) USING (path)
),
inclusions AS (
    SELECT c.path AS child_path, c.cid AS child_cid, p.path AS parent_path, p.cid AS parent_cid,
        c.size AS n_values, count(*) AS n_found, (any_value(c.n_filled) - sum(c.n))::BIGINT AS n_orphan_rows
    FROM value_counts AS c JOIN value_counts AS p USING (portal, value)
    WHERE c.path <> p.path AND c.size >= 10 AND p.size = p.n_rows
    GROUP BY ALL
    HAVING 10 * count(*) >= 9 * c.size
),
dataset_links AS (
    SELECT child_path AS path, parent_path AS linked FROM inclusions
    UNION SELECT parent_path, child_path FROM inclusions
),
dependencies AS (
    SELECT path, determinant_cid, dependent_cid, sum(size)::BIGINT AS n_rows, count(*) AS n_groups,
        sum(size - agreeing)::BIGINT AS n_violations
    FROM (
        SELECT path, determinant_cid, dependent_cid, value, sum(n) AS size, max(n) AS agreeing
        FROM (
            SELECT path, a.cid AS determinant_cid, b.cid AS dependent_cid, a.value, b.value AS other, count(*) AS n
            FROM cells AS a JOIN cells AS b USING (path, record_no)
            WHERE a.cid <> b.cid AND a.cid < 10 AND b.cid < 10
            GROUP BY ALL
        )
        GROUP BY ALL
    )
    SEMI JOIN (
        SELECT path, cid AS dependent_cid FROM cells GROUP BY ALL HAVING count(DISTINCT coalesce(value, '')) >= 2
    ) USING (path, dependent_cid)
    GROUP BY ALL
    HAVING 2 * count(*) <= sum(size)
),
parcel_rows AS (
    SELECT portal, path, record_no, row_values, row_values[list_position(labels, 'parcel id')] AS parcel_id
    FROM data_rows
    WHERE list_contains(labels, 'parcel id')
),
first_cells AS (
    SELECT notebook_id, if(json_type(json) = 'ARRAY', array_to_string(json ->> '$[*]', ''), json ->> '$') AS source
    FROM (SELECT notebook_id, try(body::JSON) -> '$.cells[0].source' AS json FROM notebooks)
    WHERE source IS NOT NULL
),
links AS (
    SELECT notebook_id, pos - 1 AS pos,
        regexp_extract(link, '^\[([^\]]*)', 1) AS label,
        regexp_extract(link, '\]\(([^\s()]+)', 1) AS url,
        nullif(lower(regexp_extract(url, '^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^:/?#]*)', 1)), '') AS host,
        nullif(regexp_extract(regexp_extract(url, '^(?:[A-Za-z][\w+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1),
            '(?:^|/)([^/]{4}-[^/]{4})/*$', 1), '') AS resource_id
    FROM first_cells, unnest(list_filter(
        regexp_extract_all(source, '!?\[[^\[\]]*\]\([^\s()]+(?: "[^"]*")?\)'), lambda found: found NOT LIKE '!%'
    )) WITH ORDINALITY AS t(link, pos)
)
