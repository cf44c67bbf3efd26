-- Distinct (tenant id, account) pairs valid and active on the newest API call day.
WITH run AS (SELECT max(dt) AS d FROM api_calls)
SELECT DISTINCT v.enterprise_id, v.enterprise_account
FROM tenant_versions v, run
WHERE v.sk_begin_date <= run.d AND run.d <= v.sk_end_date AND v.run_status = 2 AND v.enterprise_account IS NOT NULL
