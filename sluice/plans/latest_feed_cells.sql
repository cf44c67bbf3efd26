-- One row per cell row key: newest value of each feed attribute and the number of rows.
WITH newest AS (
    SELECT row_key, qualifier, value,
           row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) AS rn
    FROM feed_cells
),
piv AS (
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
n AS (SELECT row_key, count(*) AS versions FROM feed_cells GROUP BY row_key)
SELECT piv.*, n.versions FROM piv JOIN n USING (row_key)
