-- Source rows and exported events per partition day and feed.
WITH src AS (
    SELECT dt, 'action_events' AS feed, count(*) AS n FROM server_actions GROUP BY dt
    UNION ALL SELECT dt, 'api_events', count(*) FROM api_calls GROUP BY dt
    UNION ALL SELECT dt, session_kind, count(*) FROM chat_sessions
              WHERE session_kind IN ('create', 'settings', 'markread') GROUP BY 1, 2
    UNION ALL SELECT dt, 'general', count(*) FROM chat_messages GROUP BY dt
    UNION ALL SELECT dt, 'workitem', count(*) FROM workitem_messages GROUP BY dt
    UNION ALL SELECT dt, 'login_events', count(*) FROM user_logins GROUP BY dt
    UNION ALL SELECT dt, feed_kind, count(*) FROM feed_actions WHERE feed_kind IN ('reply', 'receipt', 'like') GROUP BY 1, 2
),
msg_rows AS (
    SELECT dt, enterprise_account, session_kind AS feed FROM chat_sessions
    WHERE session_kind IN ('create', 'settings', 'markread')
    UNION ALL SELECT dt, enterprise_account, 'general' FROM chat_messages
    UNION ALL SELECT dt, enterprise_account, 'workitem' FROM workitem_messages
),
msg_days AS (SELECT DISTINCT dt FROM msg_rows),
msg_pairs AS (
    SELECT DISTINCT d.dt, v.enterprise_id, v.enterprise_account FROM tenant_versions v JOIN msg_days d
      ON v.sk_begin_date <= d.dt AND d.dt <= v.sk_end_date
    WHERE v.run_status = 2 AND v.enterprise_account IS NOT NULL
),
msg_events AS (
    SELECT r.dt, r.feed, count(*) AS n
    FROM msg_rows r LEFT JOIN msg_pairs p
      ON p.dt = r.dt AND p.enterprise_account = coalesce(nullif(r.enterprise_account, ''), '_default_')
    GROUP BY 1, 2
),
api_events AS (SELECT run_date AS dt, 'api_events' AS feed, count(*) AS n FROM (WITH days AS (SELECT DISTINCT dt FROM api_calls WHERE dt IS NOT NULL),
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
FROM calls c LEFT JOIN pairs p ON p.dt = c.dt AND c.k = p.enterprise_account) b GROUP BY 1),
ev AS (
    SELECT dt, feed, n FROM src WHERE feed NOT IN ('api_events', 'create', 'settings', 'markread', 'general', 'workitem')
    UNION ALL SELECT * FROM api_events
    UNION ALL SELECT * FROM msg_events
)
SELECT coalesce(src.dt, ev.dt) AS dt, coalesce(src.feed, ev.feed) AS feed,
       coalesce(src.n, 0) AS source_rows, coalesce(ev.n, 0) AS events
FROM src FULL OUTER JOIN ev ON src.dt IS NOT DISTINCT FROM ev.dt AND src.feed = ev.feed
