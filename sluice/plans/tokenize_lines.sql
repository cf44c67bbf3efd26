-- Occurrences of each space-separated token over all lines of all documents.
WITH l AS (
    SELECT regexp_replace(unnest(string_split(text, chr(10))), chr(13) || '$', '') AS line
    FROM documents WHERE text IS NOT NULL
),
b AS (SELECT regexp_replace(line, ' +$', '') AS body FROM l),
t AS (SELECT unnest(string_split(body, ' ')) AS token FROM b WHERE body <> '')
SELECT token, count(*) AS occurrences FROM t GROUP BY token
