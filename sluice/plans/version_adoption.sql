-- Share of each day's requests by version name after dictionary backfill.
WITH dict AS (SELECT prov, max(value) AS value FROM version_names WHERE prov IS NOT NULL GROUP BY prov),
log AS (
    SELECT dt,
           CASE WHEN inner_pro_version IS NULL OR inner_pro_version = 'null' THEN '' ELSE inner_pro_version END AS pv,
           CASE WHEN version_name IS NULL OR version_name = 'null' THEN '' ELSE version_name END AS vn
    FROM server_actions
),
named AS (
    SELECT dt, CASE WHEN vn <> '' THEN vn WHEN pv <> '' THEN coalesce(dict.value, '') ELSE '' END AS VersionName
    FROM log LEFT JOIN dict ON dict.prov = log.pv AND log.pv <> ''
),
c AS (SELECT dt, VersionName, count(*) AS requests FROM named GROUP BY 1, 2)
SELECT dt, VersionName, requests, requests / sum(requests) OVER (PARTITION BY dt) AS share FROM c
