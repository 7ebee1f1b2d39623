WITH encoded AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS doc_no, encode(coalesce(text, '')) AS data,
        octet_length(data) AS n_bytes
    FROM documents
),
places AS (SELECT doc_no, data, n_bytes, unnest(range(1, n_bytes + 1)) AS place FROM encoded),
windows AS (
    SELECT doc_no, place, hex(data[place:place]) AS byte,
        if(place + 199 <= n_bytes, md5_number(data[place:place + 199]), NULL) AS content
    FROM places
),
repeated AS (SELECT content, true AS is_repeated FROM windows GROUP BY content HAVING count(*) > 1),
marked AS (
    SELECT doc_no, place, byte, count(is_repeated) OVER (
        PARTITION BY doc_no ORDER BY place ROWS 199 PRECEDING
    ) > 0 AS is_removed
    FROM windows LEFT JOIN repeated USING (content)
),
opened AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (
        PARTITION BY doc_no ORDER BY place
    ) AS opens_span
    FROM marked
),
totals AS (
    SELECT doc_no,
        count(*) FILTER (is_removed) AS n_removed,
        count(*) FILTER (opens_span) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM opened
    GROUP BY doc_no
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM encoded LEFT JOIN totals USING (doc_no)
