-- Users linked through shared devices: smallest (tenant, user) of each connected part, its users and devices.
WITH RECURSIVE e AS (
    SELECT DISTINCT tenant_id, user_id, device_id FROM (
        SELECT eid AS tenant_id, employee_id AS user_id, device_id FROM server_actions
        UNION ALL SELECT enterprise_id, user_id, device_id FROM user_logins)
    WHERE tenant_id IS NOT NULL AND user_id IS NOT NULL AND device_id IS NOT NULL
      AND device_id NOT IN ('', 'null', 'NULL')
),
uu AS (
    SELECT DISTINCT a.tenant_id AS t1, a.user_id AS u1, b.tenant_id AS t2, b.user_id AS u2
    FROM e a JOIN e b ON a.device_id = b.device_id
),
reach(t, u, lt, lu) AS (
    SELECT DISTINCT tenant_id, user_id, tenant_id, user_id FROM e
    UNION
    SELECT r.t, r.u, uu.t2, uu.u2 FROM reach r JOIN uu ON uu.t1 = r.lt AND uu.u1 = r.lu
),
lab AS (SELECT t, u, min((lt, lu)) AS label FROM reach GROUP BY 1, 2),
sizes AS (SELECT label, count(*) AS users FROM lab GROUP BY 1),
devs AS (SELECT lab.label, count(DISTINCT e.device_id) AS devices FROM e JOIN lab ON lab.t = e.tenant_id AND lab.u = e.user_id GROUP BY 1)
SELECT lab.t AS tenant_id, lab.u AS user_id, lab.label[1] AS comp_tenant, lab.label[2] AS comp_user, sizes.users, devs.devices
FROM lab JOIN sizes USING (label) JOIN devs USING (label)
