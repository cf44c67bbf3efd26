-- Reply count, mean, lower median and maximum approval minutes per day and feed plan type.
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
),
r AS (
    SELECT a.dt, c.p_feed_plan_type, a.p_approve_minutes AS m
    FROM feed_actions a
    LEFT JOIN cells c ON c.row_key = CAST(coalesce(a.eid, -10000) AS VARCHAR) || '-' || CAST(coalesce(a.p_feed_id, -10000) AS VARCHAR)
    WHERE a.feed_kind = 'reply' AND a.p_approve_minutes IS NOT NULL
),
o AS (
    SELECT *, row_number() OVER (PARTITION BY dt, p_feed_plan_type ORDER BY m) AS pos,
           count(*) OVER (PARTITION BY dt, p_feed_plan_type) AS n
    FROM r
)
SELECT dt, p_feed_plan_type, count(*) AS replies, avg(m) AS mean_minutes,
       CAST(max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN m END) AS INTEGER) AS median_minutes,
       max(m) AS max_minutes
FROM o GROUP BY 1, 2
