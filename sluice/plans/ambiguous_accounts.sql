-- Accounts valid under two or more tenant ids on the newest call day, and the calls they duplicate.
WITH run AS (SELECT max(dt) AS d FROM api_calls),
pairs AS (
    SELECT DISTINCT v.enterprise_id, v.enterprise_account FROM tenant_versions v, run
    WHERE v.sk_begin_date <= run.d AND run.d <= v.sk_end_date AND v.run_status = 2 AND v.enterprise_account IS NOT NULL
),
multi AS (
    SELECT enterprise_account, count(*) AS ids, list_sort(list(enterprise_id)) AS id_list
    FROM pairs GROUP BY 1 HAVING count(*) >= 2
),
calls AS (
    SELECT coalesce(nullif(c.enterprise_account, ''), '_default_') AS k, count(*) AS n
    FROM api_calls c, run WHERE c.dt = run.d GROUP BY 1
)
SELECT m.enterprise_account, m.ids, m.id_list, coalesce(calls.n, 0) AS calls_affected
FROM multi m LEFT JOIN calls ON calls.k = m.enterprise_account
