-- Reply, receipt and like events of the newest feed-action day, tagged by feed.
WITH run AS (SELECT max(dt) AS d FROM feed_actions),
newest AS (
    SELECT row_key, qualifier, value,
           row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) AS rn
    FROM feed_cells
),
cells AS (
    SELECT row_key,
           max(CASE WHEN qualifier = 'p_feed_type' THEN value END) AS p_feed_type,
           max(CASE WHEN qualifier = 'p_feed_plan_type' THEN value END) AS p_feed_plan_type,
           max(CASE WHEN qualifier = 'p_feed_approve_type' THEN value END) AS p_feed_approve_type,
           max(CASE WHEN qualifier = 'p_approve_flow_type' THEN value END) AS p_approve_flow_type,
           max(CASE WHEN qualifier = 'p_xt_sendfeed_numeric_a' THEN value END) AS p_xt_sendfeed_numeric_a,
           max(CASE WHEN qualifier = 'p_xt_sendfeed_numeric_b' THEN value END) AS p_xt_sendfeed_numeric_b,
           max(CASE WHEN qualifier = 'p_xt_sendfeed_numeric_c' THEN value END) AS p_xt_sendfeed_numeric_c
    FROM newest WHERE rn = 1 GROUP BY row_key
)
SELECT CAST(coalesce(a.eid, -10000) AS VARCHAR) AS distinct_id, 'b_xt_sendfeedreply_detail_v2' AS event,
       coalesce(a.eid, -10000) AS EnterpriseID, a.employee_id AS UserID,
       CAST(a.eid AS VARCHAR) || '-' || CAST(a.employee_id AS VARCHAR) AS FullUserID, a.platform AS Platform,
       a.action, a.duration AS Duration, a.service_type AS ServiceType, coalesce(a.p_feed_id, -10000) AS p_feed_id,
       a.sendfeed_reply_time AS event_time, c.p_feed_type, c.p_feed_plan_type, c.p_feed_approve_type, c.p_approve_flow_type, c.p_xt_sendfeed_numeric_a, c.p_xt_sendfeed_numeric_b, c.p_xt_sendfeed_numeric_c, a.p_feed_reply_id, a.p_isat_employee, a.p_isat_circle, a.p_source,
       CASE WHEN a.p_feed_create_time < TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' ELSE a.p_feed_create_time END AS p_feed_create_time,
       a.p_feed_creator_id, a.p_approve_employee_id,
       CASE WHEN a.p_approve_time < TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' ELSE a.p_approve_time END AS p_approve_time,
       a.p_approve_minutes, a.p_xt_sendfeedreply_numeric_a, a.p_xt_sendfeedreply_numeric_b, a.p_xt_sendfeedreply_numeric_c, CAST(NULL AS INTEGER) AS p_like_type, CAST(NULL AS BIGINT) AS p_to_employ_id, CAST(NULL AS BIGINT) AS p_from_employ_id, CAST(NULL AS TIMESTAMPTZ) AS p_like_time, 'reply' AS feed
FROM feed_actions a CROSS JOIN run
LEFT JOIN cells c ON c.row_key = CAST(coalesce(a.eid, -10000) AS VARCHAR) || '-' || CAST(coalesce(a.p_feed_id, -10000) AS VARCHAR)
WHERE a.dt = run.d AND a.feed_kind = 'reply'
UNION ALL
SELECT CAST(coalesce(a.eid, -10000) AS VARCHAR) AS distinct_id, 'b_xt_sentreceipt_detail_v2' AS event,
       coalesce(a.eid, -10000) AS EnterpriseID, a.employee_id AS UserID,
       CAST(a.eid AS VARCHAR) || '-' || CAST(a.employee_id AS VARCHAR) AS FullUserID, a.platform AS Platform,
       a.action, a.duration AS Duration, a.service_type AS ServiceType, coalesce(a.p_feed_id, -10000) AS p_feed_id,
       a.sent_receipt_time AS event_time, c.p_feed_type, c.p_feed_plan_type, c.p_feed_approve_type, c.p_approve_flow_type, c.p_xt_sendfeed_numeric_a, c.p_xt_sendfeed_numeric_b, c.p_xt_sendfeed_numeric_c, CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ),
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), 'receipt'
FROM feed_actions a CROSS JOIN run
LEFT JOIN cells c ON c.row_key = CAST(coalesce(a.eid, -10000) AS VARCHAR) || '-' || CAST(coalesce(a.p_feed_id, -10000) AS VARCHAR)
WHERE a.dt = run.d AND a.feed_kind = 'receipt'
UNION ALL
SELECT CAST(coalesce(a.eid, -10000) AS VARCHAR) AS distinct_id, 'b_xt_feedlike_detail_v2' AS event,
       coalesce(a.eid, -10000) AS EnterpriseID, a.employee_id AS UserID,
       CAST(a.eid AS VARCHAR) || '-' || CAST(a.employee_id AS VARCHAR) AS FullUserID, a.platform AS Platform,
       a.action, a.duration AS Duration, a.service_type AS ServiceType, coalesce(a.p_feed_id, -10000) AS p_feed_id,
       a.feedlike_time AS event_time, c.p_feed_type, c.p_feed_plan_type, c.p_feed_approve_type, c.p_approve_flow_type, c.p_xt_sendfeed_numeric_a, c.p_xt_sendfeed_numeric_b, c.p_xt_sendfeed_numeric_c, CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ),
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), a.p_like_type, a.p_to_employ_id, a.p_from_employ_id, a.p_like_time, 'like'
FROM feed_actions a CROSS JOIN run
LEFT JOIN cells c ON c.row_key = CAST(coalesce(a.eid, -10000) AS VARCHAR) || '-' || CAST(coalesce(a.p_feed_id, -10000) AS VARCHAR)
WHERE a.dt = run.d AND a.feed_kind = 'like'
