-- Each tenant's ten most requested path names, ties broken by name.
WITH p AS (SELECT eid, coalesce(action, '') AS a FROM server_actions WHERE eid IS NOT NULL),
seg AS (
    SELECT *, regexp_matches(a, '^/*$') AS blank,
           string_split(regexp_replace(CASE WHEN starts_with(a, '/') THEN substr(a, 2) ELSE a END, '/+$', ''), '/') AS segs
    FROM p
),
h AS (SELECT *, len(segs) AS n, lower(segs[1]) = 'a' AS mobile FROM seg),
named AS (
    SELECT eid, CASE WHEN blank THEN '' WHEN n <= 2 THEN 'CEP_' || array_to_string(segs, '_')
                     WHEN n <= 4 AND mobile THEN 'CEP_' || array_to_string(segs[1:3], '_')
                     ELSE 'CEP_' || array_to_string(segs[1:2], '_') END AS PathName
    FROM h
),
c AS (SELECT eid, PathName, count(*) AS requests FROM named WHERE PathName <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY eid ORDER BY requests DESC, PathName ASC) AS rank FROM c)
SELECT eid, CAST(rank AS INTEGER) AS rank, PathName, requests FROM r WHERE rank <= 10
