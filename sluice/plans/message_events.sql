-- General chat message events of the newest message day, attributed to the account's tenant.
WITH run AS (SELECT max(dt) AS d FROM chat_messages),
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
FROM s LEFT JOIN pairs p ON p.enterprise_account = s.k
