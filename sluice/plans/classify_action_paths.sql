-- Every distinct request path with its request count and four-level action hierarchy.
WITH p AS (SELECT coalesce(action, '') AS a, count(*) AS requests FROM server_actions GROUP BY 1),
seg AS (
    SELECT *, regexp_matches(a, '^/*$') AS blank,
           string_split(regexp_replace(CASE WHEN starts_with(a, '/') THEN substr(a, 2) ELSE a END, '/+$', ''), '/') AS segs
    FROM p
),
h AS (SELECT *, len(segs) AS n, lower(segs[1]) = 'a' AS mobile FROM seg)
SELECT a AS action, requests,
       CASE WHEN blank THEN '' WHEN n <= 2 THEN 'CEP_' || array_to_string(segs, '_')
            WHEN n <= 4 AND mobile THEN 'CEP_' || array_to_string(segs[1:3], '_')
            ELSE 'CEP_' || array_to_string(segs[1:2], '_') END AS PathName,
       CASE WHEN blank THEN '' WHEN (n = 4 AND NOT mobile) OR n >= 5 THEN 'CEP_' || array_to_string(segs[1:3], '_') ELSE '' END AS FirstActionName,
       CASE WHEN blank THEN '' WHEN n >= 5 THEN 'CEP_' || array_to_string(segs[1:4], '_') ELSE '' END AS SecondActionName,
       CASE WHEN blank OR n <= 2 THEN '' WHEN n = 3 THEN (CASE WHEN mobile THEN '' ELSE segs[3] END)
            WHEN n = 4 THEN segs[4] ELSE segs[n] END AS LastActionName
FROM h
