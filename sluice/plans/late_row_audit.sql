-- Per fact table and partition day: rows, rows without event time, late rows, rows over a day late, largest lag.
WITH t AS (
    SELECT 'server_actions' AS table_name, dt, visit_time AS ts FROM server_actions
    UNION ALL SELECT 'api_calls', dt, _time FROM api_calls
    UNION ALL SELECT 'chat_sessions', dt, create_session_time FROM chat_sessions
    UNION ALL SELECT 'chat_messages', dt, general_message_time FROM chat_messages
    UNION ALL SELECT 'workitem_messages', dt, igt_message_time FROM workitem_messages
    UNION ALL SELECT 'user_logins', dt, time FROM user_logins
    UNION ALL SELECT 'feed_actions', dt, CASE feed_kind WHEN 'reply' THEN sendfeed_reply_time
                                               WHEN 'receipt' THEN sent_receipt_time
                                               WHEN 'like' THEN feedlike_time END FROM feed_actions
),
s AS (
    SELECT table_name, dt, epoch_us(ts) AS us,
           CAST(date_diff('day', DATE '1970-01-01', strptime(dt, '%Y%m%d')::DATE) AS BIGINT) * 86400000000 AS start_us
    FROM t
)
SELECT table_name, dt, count(*) AS rows, count(*) FILTER (WHERE us IS NULL) AS no_time,
       count(*) FILTER (WHERE us < start_us) AS late,
       count(*) FILTER (WHERE start_us - us > 86400000000) AS late_1d,
       max(CASE WHEN us < start_us THEN (start_us - us) / 3600000000.0 END) AS max_lag_hours
FROM s GROUP BY 1, 2
