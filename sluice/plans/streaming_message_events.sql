-- General chat message events of every day, each resolved as of its own dt, with that dt.
WITH days AS (SELECT DISTINCT dt FROM chat_messages),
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
FROM s LEFT JOIN pairs p ON p.dt = s.dt AND p.enterprise_account = s.k
