-- Replies, receipts, likes, distinct feeds and users per day and feed type.
WITH newest AS (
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
SELECT a.dt, c.p_feed_type,
       count(*) FILTER (WHERE a.feed_kind = 'reply') AS replies,
       count(*) FILTER (WHERE a.feed_kind = 'receipt') AS receipts,
       count(*) FILTER (WHERE a.feed_kind = 'like') AS likes,
       count(DISTINCT a.p_feed_id) AS feeds,
       count(DISTINCT CASE WHEN a.eid IS NOT NULL AND a.employee_id IS NOT NULL THEN (a.eid, a.employee_id) END) AS users
FROM feed_actions a
LEFT JOIN cells c ON c.row_key = CAST(coalesce(a.eid, -10000) AS VARCHAR) || '-' || CAST(coalesce(a.p_feed_id, -10000) AS VARCHAR)
GROUP BY 1, 2
