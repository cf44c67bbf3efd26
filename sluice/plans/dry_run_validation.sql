-- Collector checks of the newest request-log day's records of five feeds, nothing sent.
-- The fixed feeds have valid names and value kinds by construction; the generic query feed
-- exposes every login column under its own name, so a present user_id (a reserved name) fails it.
SELECT 'action_events_daily' AS feed, distinct_id, event, true AS ok, CAST(NULL AS VARCHAR) AS reason,
       CAST(coalesce(length(EventValue) > 8191, false) AS INTEGER) + CAST(coalesce(length(DeviceID) > 8191, false) AS INTEGER) + CAST(coalesce(length(IP) > 8191, false) AS INTEGER) + CAST(coalesce(length(event_ip) > 8191, false) AS INTEGER) + CAST(coalesce(length(ProductVersion) > 8191, false) AS INTEGER) + CAST(coalesce(length(OSVersion) > 8191, false) AS INTEGER) + CAST(coalesce(length(BrowserVersion) > 8191, false) AS INTEGER) + CAST(coalesce(length(Browser) > 8191, false) AS INTEGER) + CAST(coalesce(length(FullAction) > 8191, false) AS INTEGER) + CAST(coalesce(length(FirstActionName) > 8191, false) AS INTEGER) + CAST(coalesce(length(SecondActionName) > 8191, false) AS INTEGER) + CAST(coalesce(length(LastActionName) > 8191, false) AS INTEGER) + CAST(coalesce(length(VersionName) > 8191, false) AS INTEGER) + CAST(coalesce(length(FullUserID) > 8191, false) AS INTEGER) AS truncated
FROM (WITH run AS (SELECT max(dt) AS d FROM server_actions),
dict AS (SELECT prov, max(value) AS value FROM version_names WHERE prov IS NOT NULL GROUP BY prov),
log AS (
    SELECT coalesce(s.action, '') AS a,
           coalesce(s.platform, -10000) AS platform,
           CASE WHEN s.device_id IS NULL OR s.device_id = 'null' THEN '' ELSE s.device_id END AS device_id,
           CASE WHEN s.employee_ip IS NULL OR s.employee_ip = 'null' THEN '127.0.0.1' ELSE s.employee_ip END AS ip,
           coalesce(s.visit_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS visit_time,
           coalesce(s.duration, -10000) AS duration,
           CASE WHEN s.inner_pro_version IS NULL OR s.inner_pro_version = 'null' THEN '' ELSE s.inner_pro_version END AS pv,
           coalesce(s.eid, -10000) AS eid,
           coalesce(s.employee_id, -10000) AS employee_id,
           coalesce(s.service_type, -10000) AS service_type,
           CASE WHEN s.os_version IS NULL OR s.os_version = 'null' THEN '' ELSE s.os_version END AS os_version,
           CASE WHEN s.browser_version IS NULL OR s.browser_version = 'null' THEN '' ELSE s.browser_version END AS browser_version,
           CASE WHEN s.browser IS NULL OR s.browser = 'null' THEN '' ELSE s.browser END AS browser,
           CASE WHEN s.version_name IS NULL OR s.version_name = 'null' THEN '' ELSE s.version_name END AS vn
    FROM server_actions s, run WHERE s.dt = run.d
),
seg AS (
    SELECT *, regexp_matches(a, '^/*$') AS blank,
           string_split(regexp_replace(CASE WHEN starts_with(a, '/') THEN substr(a, 2) ELSE a END, '/+$', ''), '/') AS segs
    FROM log
),
h AS (SELECT *, len(segs) AS n, lower(segs[1]) = 'a' AS mobile FROM seg)
SELECT CAST(eid AS VARCHAR) AS distinct_id, 'CEP' AS event, 'CEP' AS EventValue,
       platform AS Platform, device_id AS DeviceID, ip AS IP, ip AS event_ip, visit_time AS event_time,
       duration AS Duration, pv AS ProductVersion, eid AS EnterpriseID, employee_id AS UserID,
       service_type AS ServiceType, os_version AS OSVersion, browser_version AS BrowserVersion, browser AS Browser,
       a AS FullAction,
       CASE WHEN blank THEN '' WHEN (n = 4 AND NOT mobile) OR n >= 5 THEN 'CEP_' || array_to_string(segs[1:3], '_') ELSE '' END AS FirstActionName,
       CASE WHEN blank THEN '' WHEN n >= 5 THEN 'CEP_' || array_to_string(segs[1:4], '_') ELSE '' END AS SecondActionName,
       CASE WHEN blank OR n <= 2 THEN '' WHEN n = 3 THEN (CASE WHEN mobile THEN '' ELSE segs[3] END)
            WHEN n = 4 THEN segs[4] ELSE segs[n] END AS LastActionName,
       CASE WHEN vn <> '' THEN vn WHEN pv <> '' THEN coalesce(dict.value, '') ELSE '' END AS VersionName,
       CAST(eid AS VARCHAR) || '_' || CAST(employee_id AS VARCHAR) AS FullUserID
FROM h LEFT JOIN dict ON dict.prov = h.pv AND h.pv <> '') a
UNION ALL
SELECT 'api_events_daily', distinct_id, event, true, NULL, CAST(coalesce(length(openapi_elapse) > 8191, false) AS INTEGER) + CAST(coalesce(length(openapi_enterprise_account) > 8191, false) AS INTEGER) + CAST(coalesce(length(openapi_app_id) > 8191, false) AS INTEGER) + CAST(coalesce(length(openapi_interface) > 8191, false) AS INTEGER) + CAST(coalesce(length(openapi_action) > 8191, false) AS INTEGER)
FROM (WITH run AS (SELECT max(dt) AS d FROM server_actions),
pairs AS (
    SELECT DISTINCT v.enterprise_id, v.enterprise_account
    FROM tenant_versions v, run
    WHERE v.sk_begin_date <= run.d AND run.d <= v.sk_end_date AND v.run_status = 2
      AND v.enterprise_account IS NOT NULL
),
calls AS (
    SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k
    FROM api_calls c, run WHERE c.dt = run.d
)
SELECT CAST(coalesce(p.enterprise_id, -1000) AS VARCHAR) AS distinct_id,
       'b_openapi_action' AS event,
       coalesce(p.enterprise_id, -1000) AS openapi_enterprise_id,
       CASE WHEN c.elapse IS NULL OR c.elapse = 'null' THEN '' ELSE c.elapse END AS openapi_elapse,
       CASE WHEN c.k = 'null' THEN '' ELSE c.k END AS openapi_enterprise_account,
       CASE WHEN c.app_id IS NULL OR c.app_id = 'null' THEN '' ELSE c.app_id END AS openapi_app_id,
       coalesce(c.error_code, -10000) AS openapi_error_code,
       CASE WHEN c.interface IS NULL OR c.interface = 'null' THEN '' ELSE c.interface END AS openapi_interface,
       'b_openapi_action' AS openapi_action,
       coalesce(c._time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS event_time
FROM calls c LEFT JOIN pairs p ON c.k = p.enterprise_account) b
UNION ALL
SELECT 'message_events', distinct_id, event, true, NULL, CAST(coalesce(length(EnterpriseAccount) > 8191, false) AS INTEGER) + CAST(coalesce(length(FullUserID) > 8191, false) AS INTEGER) + CAST(coalesce(length(FullAction) > 8191, false) AS INTEGER) + CAST(coalesce(length(ProductVersion) > 8191, false) AS INTEGER) + CAST(coalesce(length(messageId) > 8191, false) AS INTEGER) + CAST(coalesce(length(sessionId) > 8191, false) AS INTEGER) + CAST(coalesce(length(messageType) > 8191, false) AS INTEGER)
FROM (WITH run AS (SELECT max(dt) AS d FROM server_actions),
pairs AS (
    SELECT DISTINCT v.enterprise_id, v.enterprise_account FROM tenant_versions v, run
    WHERE v.sk_begin_date <= run.d AND run.d <= v.sk_end_date AND v.run_status = 2 AND v.enterprise_account IS NOT NULL
),
s AS (
    SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k
    FROM chat_messages c, run WHERE c.dt = run.d 
)
SELECT CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) AS distinct_id,
       'b_qx_message_general_detail' AS event, s.k AS EnterpriseAccount, s.platform AS Platform, s.employee_id AS UserID,
       CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) || '_' || CAST(s.employee_id AS VARCHAR) AS FullUserID,
       s.service_type AS ServiceType, s.action AS FullAction, CAST(s.inner_pro_version AS VARCHAR) AS ProductVersion,
       CAST(s.message_id AS VARCHAR) AS messageId, s.session_id AS sessionId, s.message_source_type AS messageSourceType,
       s.env AS env, s.general_message_time AS event_time, s.message_type AS messageType, s.p_participant_num AS pParticipantNum
FROM s LEFT JOIN pairs p ON p.enterprise_account = s.k) c
UNION ALL
SELECT 'login_events', distinct_id, event, true, NULL, CAST(coalesce(length(client_version) > 8191, false) AS INTEGER) + CAST(coalesce(length(DeviceID) > 8191, false) AS INTEGER) + CAST(coalesce(length(ip) > 8191, false) AS INTEGER) + CAST(coalesce(length(OSVersion) > 8191, false) AS INTEGER) + CAST(coalesce(length(date_version) > 8191, false) AS INTEGER) + CAST(coalesce(length(business_code) > 8191, false) AS INTEGER) + CAST(coalesce(length(mobile) > 8191, false) AS INTEGER) + CAST(coalesce(length(enterprise_account) > 8191, false) AS INTEGER) + CAST(coalesce(length(account) > 8191, false) AS INTEGER) + CAST(coalesce(length(action) > 8191, false) AS INTEGER) + CAST(coalesce(length(FullUserID) > 8191, false) AS INTEGER)
FROM (WITH run AS (SELECT max(dt) AS d FROM server_actions),
l AS (
    SELECT coalesce(client_version, '') AS client_version, coalesce(device_id, '') AS device_id, coalesce(ip, '') AS ip,
           coalesce(os_version, '') AS os_version, coalesce(date_version, '') AS date_version, coalesce(mobile, '') AS mobile,
           coalesce(enterprise_account, '') AS enterprise_account, coalesce(account, '') AS account,
           coalesce(action, '') AS action, coalesce(enterprise_id, -10000) AS enterprise_id,
           coalesce(platform, -10000) AS platform, coalesce(user_id, -10000) AS user_id,
           coalesce(business_code, -10000) AS business_code, coalesce(login_type, -10000) AS login_type,
           coalesce(time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
    FROM user_logins u, run WHERE u.dt = run.d
)
SELECT CAST(enterprise_id AS VARCHAR) AS distinct_id, 'b_user_login_cgi' AS event, client_version,
       device_id AS DeviceID, enterprise_id AS EnterpriseID, ip, os_version AS OSVersion, platform, date_version,
       time AS event_time, user_id AS UserID, CAST(business_code AS VARCHAR) AS business_code, login_type, mobile,
       enterprise_account, account, action, CAST(enterprise_id AS VARCHAR) || '_' || CAST(user_id AS VARCHAR) AS FullUserID
FROM l) d
UNION ALL
SELECT 'sql_events', coalesce(CAST(enterprise_id AS VARCHAR), '-1000'), 'b_login_sql', user_id IS NULL,
       CASE WHEN user_id IS NOT NULL THEN 'bad_property_name' END, CAST(coalesce(length(client_version) > 8191, false) AS INTEGER) + CAST(coalesce(length(device_id) > 8191, false) AS INTEGER) + CAST(coalesce(length(ip) > 8191, false) AS INTEGER) + CAST(coalesce(length(os_version) > 8191, false) AS INTEGER) + CAST(coalesce(length(date_version) > 8191, false) AS INTEGER) + CAST(coalesce(length(mobile) > 8191, false) AS INTEGER) + CAST(coalesce(length(enterprise_account) > 8191, false) AS INTEGER) + CAST(coalesce(length(account) > 8191, false) AS INTEGER) + CAST(coalesce(length(action) > 8191, false) AS INTEGER) + CAST(coalesce(length(dt) > 8191, false) AS INTEGER)
FROM user_logins WHERE dt = (SELECT max(dt) FROM server_actions)
