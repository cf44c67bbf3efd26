-- Daily API events for every day from the first to the last call day, tagged with the run date.
WITH days AS (SELECT DISTINCT dt FROM api_calls WHERE dt IS NOT NULL),
pairs AS (
    SELECT DISTINCT d.dt, v.enterprise_id, v.enterprise_account FROM tenant_versions v JOIN days d
      ON v.sk_begin_date <= d.dt AND d.dt <= v.sk_end_date
    WHERE v.run_status = 2 AND v.enterprise_account IS NOT NULL
),
calls AS (
    SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k
    FROM api_calls c WHERE c.dt IS NOT NULL
)
SELECT c.dt AS run_date, CAST(coalesce(p.enterprise_id, -1000) AS VARCHAR) AS distinct_id,
       'b_openapi_action' AS event,
       coalesce(p.enterprise_id, -1000) AS openapi_enterprise_id,
       CASE WHEN c.elapse IS NULL OR c.elapse = 'null' THEN '' ELSE c.elapse END AS openapi_elapse,
       CASE WHEN c.k = 'null' THEN '' ELSE c.k END AS openapi_enterprise_account,
       CASE WHEN c.app_id IS NULL OR c.app_id = 'null' THEN '' ELSE c.app_id END AS openapi_app_id,
       coalesce(c.error_code, -10000) AS openapi_error_code,
       CASE WHEN c.interface IS NULL OR c.interface = 'null' THEN '' ELSE c.interface END AS openapi_interface,
       'b_openapi_action' AS openapi_action,
       coalesce(c._time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS event_time
FROM calls c LEFT JOIN pairs p ON p.dt = c.dt AND c.k = p.enterprise_account
