-- Per call day: calls, events, unresolved events, default-account calls and multi-tenant calls.
WITH days AS (SELECT DISTINCT dt FROM api_calls),
pairs AS (
    SELECT DISTINCT d.dt, v.enterprise_id, v.enterprise_account FROM tenant_versions v JOIN days d
      ON v.sk_begin_date <= d.dt AND d.dt <= v.sk_end_date
    WHERE v.run_status = 2 AND v.enterprise_account IS NOT NULL
),
calls AS (
    SELECT row_number() OVER () AS rid, c.dt, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k,
           coalesce(c.enterprise_account, '') = '' AS is_default
    FROM api_calls c
),
per_call AS (
    SELECT c.rid, c.dt, c.is_default, count(*) AS events, count(*) FILTER (WHERE p.enterprise_id IS NULL) AS unresolved
    FROM calls c LEFT JOIN pairs p ON p.dt = c.dt AND p.enterprise_account = c.k
    GROUP BY 1, 2, 3
)
SELECT dt, count(*) AS calls, sum(events)::BIGINT AS events, sum(unresolved)::BIGINT AS unresolved,
       count(*) FILTER (WHERE is_default) AS default_account, count(*) FILTER (WHERE events > 1) AS multi_resolved
FROM per_call GROUP BY dt
