-- Requests and users over every grouping set of (day, platform, cleaned browser).
WITH log AS (
    SELECT dt, platform, CASE WHEN browser IS NULL OR browser = 'null' THEN '' ELSE browser END AS browser,
           CASE WHEN eid IS NOT NULL AND employee_id IS NOT NULL THEN (eid, employee_id) END AS u
    FROM server_actions
)
SELECT dt, platform, browser,
       grouping(dt) = 1 AS g_dt, grouping(platform) = 1 AS g_platform, grouping(browser) = 1 AS g_browser,
       count(*) AS requests, count(DISTINCT u) AS users
FROM log GROUP BY CUBE (dt, platform, browser)
