-- All five messaging feeds of the newest general-message day, tagged by feed.
WITH run AS (SELECT max(dt) AS d FROM chat_messages),
pairs AS (
    SELECT DISTINCT v.enterprise_id, v.enterprise_account FROM tenant_versions v, run
    WHERE v.sk_begin_date <= run.d AND run.d <= v.sk_end_date AND v.run_status = 2 AND v.enterprise_account IS NOT NULL
)
SELECT CASE WHEN s.employee_id IS NULL THEN '-1000' ELSE CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) END AS distinct_id,
       'b_qx_createsession_detail' AS event, s.k AS EnterpriseAccount, s.platform AS Platform, s.employee_id AS UserID,
       CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) || '_' || CAST(s.employee_id AS VARCHAR) AS FullUserID,
       s.service_type AS ServiceType, s.action AS FullAction, CAST(s.inner_pro_version AS VARCHAR) AS ProductVersion,
       CAST(s.message_id AS VARCHAR) AS messageId, s.session_id AS sessionId, s.message_source_type AS messageSourceType,
       s.env AS env,
       s.create_session_time AS event_time, CAST(s.session_type AS VARCHAR) AS sessionType, CAST(NULL AS VARCHAR) AS messageType,
       CAST(NULL AS INTEGER) AS pParticipantNum, CAST(NULL AS INTEGER) AS pWorkItemType, CAST(NULL AS BIGINT) AS pFeedId,
       'create' AS feed
FROM (SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k FROM chat_sessions c, run WHERE c.dt = run.d AND c.session_kind = 'create') s
LEFT JOIN pairs p ON p.enterprise_account = s.k
UNION ALL
SELECT CASE WHEN s.employee_id IS NULL THEN '-1000' ELSE CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) END AS distinct_id,
       'b_qx_createsession_detail' AS event, s.k AS EnterpriseAccount, s.platform AS Platform, s.employee_id AS UserID,
       CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) || '_' || CAST(s.employee_id AS VARCHAR) AS FullUserID,
       s.service_type AS ServiceType, s.action AS FullAction, CAST(s.inner_pro_version AS VARCHAR) AS ProductVersion,
       CAST(s.message_id AS VARCHAR) AS messageId, s.session_id AS sessionId, s.message_source_type AS messageSourceType,
       s.env AS env,
       s.create_session_time AS event_time, CAST(s.session_type AS VARCHAR) AS sessionType, CAST(NULL AS VARCHAR) AS messageType,
       CAST(NULL AS INTEGER) AS pParticipantNum, CAST(NULL AS INTEGER) AS pWorkItemType, CAST(NULL AS BIGINT) AS pFeedId,
       'settings' AS feed
FROM (SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k FROM chat_sessions c, run WHERE c.dt = run.d AND c.session_kind = 'settings') s
LEFT JOIN pairs p ON p.enterprise_account = s.k
UNION ALL
SELECT CASE WHEN s.employee_id IS NULL THEN '-1000' ELSE CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) END AS distinct_id,
       'b_qx_markread_session_detail' AS event, s.k AS EnterpriseAccount, s.platform AS Platform, s.employee_id AS UserID,
       CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) || '_' || CAST(s.employee_id AS VARCHAR) AS FullUserID,
       s.service_type AS ServiceType, s.action AS FullAction, CAST(s.inner_pro_version AS VARCHAR) AS ProductVersion,
       CAST(s.message_id AS VARCHAR) AS messageId, s.session_id AS sessionId, s.message_source_type AS messageSourceType,
       s.env AS env,
       s.create_session_time AS event_time, CAST(s.session_type AS VARCHAR) AS sessionType, CAST(NULL AS VARCHAR) AS messageType,
       CAST(NULL AS INTEGER) AS pParticipantNum, CAST(NULL AS INTEGER) AS pWorkItemType, CAST(NULL AS BIGINT) AS pFeedId,
       'markread' AS feed
FROM (SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k FROM chat_sessions c, run WHERE c.dt = run.d AND c.session_kind = 'markread') s
LEFT JOIN pairs p ON p.enterprise_account = s.k
UNION ALL
SELECT CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) AS distinct_id,
       'b_qx_message_general_detail' AS event, s.k AS EnterpriseAccount, s.platform AS Platform, s.employee_id AS UserID,
       CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) || '_' || CAST(s.employee_id AS VARCHAR) AS FullUserID,
       s.service_type AS ServiceType, s.action AS FullAction, CAST(s.inner_pro_version AS VARCHAR) AS ProductVersion,
       CAST(s.message_id AS VARCHAR) AS messageId, s.session_id AS sessionId, s.message_source_type AS messageSourceType,
       s.env AS env,
       s.general_message_time AS event_time, CAST(NULL AS VARCHAR) AS sessionType, CAST(s.message_type AS VARCHAR) AS messageType,
       CAST(s.p_participant_num AS INTEGER) AS pParticipantNum, CAST(NULL AS INTEGER) AS pWorkItemType, CAST(NULL AS BIGINT) AS pFeedId,
       'general' AS feed
FROM (SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k FROM chat_messages c, run WHERE c.dt = run.d ) s
LEFT JOIN pairs p ON p.enterprise_account = s.k
UNION ALL
SELECT CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) AS distinct_id,
       'b_qx_message_igt_detail' AS event, s.k AS EnterpriseAccount, s.platform AS Platform, s.employee_id AS UserID,
       CAST(coalesce(p.enterprise_id, -10000) AS VARCHAR) || '_' || CAST(s.employee_id AS VARCHAR) AS FullUserID,
       s.service_type AS ServiceType, s.action AS FullAction, CAST(s.inner_pro_version AS VARCHAR) AS ProductVersion,
       CAST(s.message_id AS VARCHAR) AS messageId, s.session_id AS sessionId, s.message_source_type AS messageSourceType,
       s.env AS env,
       s.igt_message_time AS event_time, CAST(NULL AS VARCHAR) AS sessionType, CAST(s.message_type AS VARCHAR) AS messageType,
       CAST(NULL AS INTEGER) AS pParticipantNum, CAST(s.p_workitem_type AS INTEGER) AS pWorkItemType, CAST(s.p_feed_id AS BIGINT) AS pFeedId,
       'workitem' AS feed
FROM (SELECT c.*, coalesce(nullif(c.enterprise_account, ''), '_default_') AS k FROM workitem_messages c, run WHERE c.dt = run.d ) s
LEFT JOIN pairs p ON p.enterprise_account = s.k
