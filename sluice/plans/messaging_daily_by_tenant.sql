-- Events and distinct users per day, resolved tenant id and messaging feed, each row resolved as of its dt.
WITH rows_ AS (
    SELECT dt, enterprise_account, employee_id, session_kind AS feed FROM chat_sessions
    UNION ALL SELECT dt, enterprise_account, employee_id, 'general' FROM chat_messages
    UNION ALL SELECT dt, enterprise_account, employee_id, 'workitem' FROM workitem_messages
),
days AS (SELECT DISTINCT dt FROM rows_),
pairs AS (
    SELECT DISTINCT d.dt, v.enterprise_id, v.enterprise_account FROM tenant_versions v JOIN days d
      ON v.sk_begin_date <= d.dt AND d.dt <= v.sk_end_date
    WHERE v.run_status = 2 AND v.enterprise_account IS NOT NULL
),
ev AS (
    SELECT r.dt, r.feed, r.employee_id,
           CASE WHEN r.feed IN ('create', 'settings', 'markread') AND r.employee_id IS NULL THEN '-1000'
                ELSE CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) END AS distinct_id
    FROM rows_ r LEFT JOIN pairs p
      ON p.dt = r.dt AND p.enterprise_account = coalesce(nullif(r.enterprise_account, ''), '_default_')
    WHERE r.feed IN ('create', 'settings', 'markread', 'general', 'workitem')
)
SELECT dt, distinct_id, feed, count(*) AS events, count(DISTINCT employee_id) AS users FROM ev GROUP BY 1, 2, 3
