-- Activity and loss flags of every current tenant on the newest day of the request log.
WITH run AS (SELECT strptime(max(dt), '%Y%m%d')::DATE AS d FROM server_actions),
messages AS (
    SELECT enterprise_account, employee_id, dt FROM chat_sessions
    WHERE session_kind IN ('create', 'settings', 'markread') AND employee_id IS NOT NULL
    UNION ALL SELECT enterprise_account, employee_id, dt FROM chat_messages
    UNION ALL SELECT enterprise_account, employee_id, dt FROM workitem_messages
),
acts AS (
    SELECT eid AS tenant, employee_id AS person, dt FROM server_actions
    UNION ALL SELECT enterprise_id, user_id, dt FROM user_logins
    UNION ALL SELECT eid, employee_id, dt FROM feed_actions
    UNION ALL
    SELECT v.enterprise_id, m.employee_id, m.dt FROM messages m
    JOIN tenant_versions v ON v.enterprise_account = coalesce(nullif(m.enterprise_account, ''), '_default_')
        AND v.run_status = 2 AND v.sk_begin_date <= m.dt AND m.dt <= v.sk_end_date
),
aged AS (SELECT tenant, person, date_diff('day', try_strptime(dt, '%Y%m%d')::DATE, run.d) AS age FROM acts, run),
totals AS (
    SELECT tenant, bool_or(age = 0) AS day1, bool_or(age < 7) AS week1, bool_or(age < 30) AS month1,
           bool_or(age BETWEEN 7 AND 13) AS week2, bool_or(age BETWEEN 30 AND 59) AS month2,
           count(DISTINCT person) FILTER (WHERE age = 0) AS u1, count(DISTINCT person) FILTER (WHERE age < 7) AS u7,
           count(DISTINCT person) FILTER (WHERE age < 30) AS u30
    FROM aged WHERE age >= 0 GROUP BY tenant
),
tenants AS (SELECT DISTINCT enterprise_id FROM tenant_versions WHERE sk_end_date = '29990101')
SELECT CAST(enterprise_id AS VARCHAR) AS distinct_id,
       CASE WHEN day1 THEN 'Y' ELSE 'N' END AS active_daily, CASE WHEN week1 THEN 'Y' ELSE 'N' END AS active_weekly,
       CASE WHEN month1 THEN 'Y' ELSE 'N' END AS active_monthly,
       CASE WHEN week2 AND NOT week1 THEN 'Y' ELSE 'N' END AS active_lost_weekly,
       CASE WHEN month2 AND NOT month1 THEN 'Y' ELSE 'N' END AS active_lost_monthly,
       coalesce(u1, 0) AS active_users_daily, coalesce(u7, 0) AS active_users_weekly, coalesce(u30, 0) AS active_users_monthly
FROM tenants LEFT JOIN totals ON tenant = enterprise_id
