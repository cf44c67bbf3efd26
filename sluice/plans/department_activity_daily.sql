-- Activity of each sales department's tenants by day; department '' stands for tenants without one.
WITH acts AS (
    SELECT dt AS day, eid AS tenant, employee_id AS person, 1 AS request, 0 AS login FROM server_actions
    UNION ALL SELECT dt, enterprise_id, user_id, 0, 1 FROM user_logins
    UNION ALL SELECT dt, eid, employee_id, 0, 0 FROM feed_actions
),
known AS (SELECT * FROM acts WHERE tenant IS NOT NULL AND person IS NOT NULL),
places AS (
    SELECT DISTINCT dt AS day, enterprise_id AS tenant, seller_account_dept_name AS department FROM partners
    WHERE seller_account_dept_name <> ''
)
SELECT coalesce(p.day, k.day) AS day, coalesce(p.department, '') AS department,
       count(DISTINCT coalesce(p.tenant, k.tenant)) AS tenants, count(DISTINCT k.tenant) AS active_tenants,
       count(DISTINCT CASE WHEN k.tenant IS NOT NULL THEN (k.tenant, k.person) END) AS active_users,
       CAST(coalesce(sum(k.request), 0) AS BIGINT) AS requests, CAST(coalesce(sum(k.login), 0) AS BIGINT) AS logins
FROM places p FULL JOIN known k ON k.day = p.day AND k.tenant = p.tenant
GROUP BY 1, 2
