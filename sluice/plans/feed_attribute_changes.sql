-- New and changed feed attributes by day, with the values before and after.
WITH latest AS (
    SELECT CAST(make_timestamp(version * 1000) AS DATE) AS day, row_key, qualifier, value
    FROM feed_cells
    WHERE qualifier IN ('p_feed_type', 'p_feed_plan_type', 'p_feed_approve_type', 'p_approve_flow_type',
                        'p_xt_sendfeed_numeric_a', 'p_xt_sendfeed_numeric_b', 'p_xt_sendfeed_numeric_c')
    QUALIFY row_number() OVER (PARTITION BY row_key, qualifier, version // 86400000 ORDER BY version DESC) = 1
),
compared AS (
    SELECT day, row_key, qualifier, lag(value) OVER w AS old_value, value AS new_value, row_number() OVER w = 1 AS is_new
    FROM latest WINDOW w AS (PARTITION BY row_key, qualifier ORDER BY day)
)
SELECT * FROM compared WHERE is_new OR old_value IS DISTINCT FROM new_value
