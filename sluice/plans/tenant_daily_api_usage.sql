-- Per day and resolved tenant: API events, errors, distinct applications and interfaces.
WITH days AS (SELECT DISTINCT dt FROM api_calls),
pairs AS (
    SELECT DISTINCT d.dt, v.enterprise_id, v.enterprise_account FROM tenant_versions v JOIN days d
      ON v.sk_begin_date <= d.dt AND d.dt <= v.sk_end_date
    WHERE v.run_status = 2 AND v.enterprise_account IS NOT NULL
),
calls AS (SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k FROM api_calls c),
ev AS (
    SELECT c.dt, coalesce(p.enterprise_id, -1000) AS id, coalesce(c.error_code, -10000) AS code,
           CASE WHEN c.app_id IS NULL OR c.app_id = 'null' THEN '' ELSE c.app_id END AS app,
           CASE WHEN c.interface IS NULL OR c.interface = 'null' THEN '' ELSE c.interface END AS iface
    FROM calls c LEFT JOIN pairs p ON p.dt = c.dt AND p.enterprise_account = c.k
)
SELECT dt, id AS openapi_enterprise_id, count(*) AS events,
       count(*) FILTER (WHERE code NOT IN (0, -10000)) AS errors,
       count(DISTINCT nullif(app, '')) AS apps, count(DISTINCT nullif(iface, '')) AS interfaces
FROM ev GROUP BY 1, 2
