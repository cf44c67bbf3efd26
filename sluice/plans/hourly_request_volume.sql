-- Requests, users and tenants per partition hour and platform.
SELECT dt, hr, platform, count(*) AS requests,
       count(DISTINCT CASE WHEN eid IS NOT NULL AND employee_id IS NOT NULL THEN (eid, employee_id) END) AS users,
       count(DISTINCT eid) AS tenants
FROM server_actions GROUP BY dt, hr, platform
