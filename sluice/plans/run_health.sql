-- Sent and failed records per request-log day and checked feed, with health flags.
-- Fixed feeds never fail the checks; the generic query feed fails rows with a present user_id.
WITH days AS (SELECT DISTINCT dt FROM server_actions),
feeds AS (SELECT unnest(['action_events_daily', 'api_events_daily', 'message_events', 'login_events', 'sql_events']) AS feed),
outcomes AS (
    SELECT dt, 'action_events_daily' AS feed, count(*) AS sent, 0 AS failed FROM server_actions GROUP BY dt
    UNION ALL
    SELECT run_date, 'api_events_daily', count(*), 0 FROM (WITH days AS (SELECT DISTINCT dt FROM api_calls WHERE dt IS NOT NULL),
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
FROM calls c LEFT JOIN pairs p ON p.dt = c.dt AND c.k = p.enterprise_account) b GROUP BY run_date
    UNION ALL
    SELECT dt, 'message_events', count(*), 0 FROM (WITH days AS (SELECT DISTINCT dt FROM chat_messages),
pairs AS (
    SELECT DISTINCT d.dt, v.enterprise_id, v.enterprise_account FROM tenant_versions v JOIN days d
      ON v.sk_begin_date <= d.dt AND d.dt <= v.sk_end_date
    WHERE v.run_status = 2 AND v.enterprise_account IS NOT NULL
),
s AS (
    SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k
    FROM chat_messages c
)
SELECT CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) AS distinct_id,
       'b_qx_message_general_detail' AS event, s.k AS EnterpriseAccount, s.platform AS Platform, s.employee_id AS UserID,
       CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) || '_' || CAST(s.employee_id AS VARCHAR) AS FullUserID,
       s.service_type AS ServiceType, s.action AS FullAction, CAST(s.inner_pro_version AS VARCHAR) AS ProductVersion,
       CAST(s.message_id AS VARCHAR) AS messageId, s.session_id AS sessionId, s.message_source_type AS messageSourceType,
       s.env AS env, s.general_message_time AS event_time, s.message_type AS messageType, s.p_participant_num AS pParticipantNum, s.dt
FROM s LEFT JOIN pairs p ON p.dt = s.dt AND p.enterprise_account = s.k) m GROUP BY dt
    UNION ALL
    SELECT dt, 'login_events', count(*), 0 FROM user_logins GROUP BY dt
    UNION ALL
    SELECT dt, 'sql_events', count(*) FILTER (WHERE user_id IS NULL), count(*) FILTER (WHERE user_id IS NOT NULL)
    FROM user_logins GROUP BY dt
),
runs AS (SELECT days.dt, feeds.feed FROM days, feeds)
SELECT r.dt, r.feed, coalesce(o.sent, 0)::BIGINT AS sent, coalesce(o.failed, 0)::BIGINT AS failed,
       list_filter([CASE WHEN coalesce(o.failed, 0) > 0 THEN 'errors' END,
                    CASE WHEN r.feed = 'sql_events' AND coalesce(o.sent, 0) < 10 THEN 'low_volume' END],
                   lambda x: x IS NOT NULL) AS flags
FROM runs r LEFT JOIN outcomes o ON o.dt = r.dt AND o.feed = r.feed
