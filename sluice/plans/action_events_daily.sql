-- 'CEP' events of the newest request-log day, with action hierarchy and backfilled version names.
WITH run AS (SELECT max(dt) AS d FROM server_actions),
dict AS (SELECT prov, max(value) AS value FROM version_names WHERE prov IS NOT NULL GROUP BY prov),
log AS (
    SELECT coalesce(s.action, '') AS a,
           coalesce(s.platform, -10000) AS platform,
           CASE WHEN s.device_id IS NULL OR s.device_id = 'null' THEN '' ELSE s.device_id END AS device_id,
           CASE WHEN s.employee_ip IS NULL OR s.employee_ip = 'null' THEN '127.0.0.1' ELSE s.employee_ip END AS ip,
           coalesce(s.visit_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS visit_time,
           coalesce(s.duration, -10000) AS duration,
           CASE WHEN s.inner_pro_version IS NULL OR s.inner_pro_version = 'null' THEN '' ELSE s.inner_pro_version END AS pv,
           coalesce(s.eid, -10000) AS eid,
           coalesce(s.employee_id, -10000) AS employee_id,
           coalesce(s.service_type, -10000) AS service_type,
           CASE WHEN s.os_version IS NULL OR s.os_version = 'null' THEN '' ELSE s.os_version END AS os_version,
           CASE WHEN s.browser_version IS NULL OR s.browser_version = 'null' THEN '' ELSE s.browser_version END AS browser_version,
           CASE WHEN s.browser IS NULL OR s.browser = 'null' THEN '' ELSE s.browser END AS browser,
           CASE WHEN s.version_name IS NULL OR s.version_name = 'null' THEN '' ELSE s.version_name END AS vn
    FROM server_actions s, run WHERE s.dt = run.d
),
seg AS (
    SELECT *, regexp_matches(a, '^/*$') AS blank,
           string_split(regexp_replace(CASE WHEN starts_with(a, '/') THEN substr(a, 2) ELSE a END, '/+$', ''), '/') AS segs
    FROM log
),
h AS (SELECT *, len(segs) AS n, lower(segs[1]) = 'a' AS mobile FROM seg)
SELECT CAST(eid AS VARCHAR) AS distinct_id, 'CEP' AS event, 'CEP' AS EventValue,
       platform AS Platform, device_id AS DeviceID, ip AS IP, ip AS event_ip, visit_time AS event_time,
       duration AS Duration, pv AS ProductVersion, eid AS EnterpriseID, employee_id AS UserID,
       service_type AS ServiceType, os_version AS OSVersion, browser_version AS BrowserVersion, browser AS Browser,
       a AS FullAction,
       CASE WHEN blank THEN '' WHEN (n = 4 AND NOT mobile) OR n >= 5 THEN 'CEP_' || array_to_string(segs[1:3], '_') ELSE '' END AS FirstActionName,
       CASE WHEN blank THEN '' WHEN n >= 5 THEN 'CEP_' || array_to_string(segs[1:4], '_') ELSE '' END AS SecondActionName,
       CASE WHEN blank OR n <= 2 THEN '' WHEN n = 3 THEN (CASE WHEN mobile THEN '' ELSE segs[3] END)
            WHEN n = 4 THEN segs[4] ELSE segs[n] END AS LastActionName,
       CASE WHEN vn <> '' THEN vn WHEN pv <> '' THEN coalesce(dict.value, '') ELSE '' END AS VersionName,
       CAST(eid AS VARCHAR) || '_' || CAST(employee_id AS VARCHAR) AS FullUserID
FROM h LEFT JOIN dict ON dict.prov = h.pv AND h.pv <> ''
