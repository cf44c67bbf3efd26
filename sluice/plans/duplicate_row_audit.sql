-- Rows, distinct rows, extra copies and repeated groups per fact table and partition day.
WITH c AS (
SELECT 'server_actions' AS table_name, dt, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM server_actions GROUP BY ALL) g GROUP BY dt
UNION ALL
SELECT 'api_calls' AS table_name, dt, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM api_calls GROUP BY ALL) g GROUP BY dt
UNION ALL
SELECT 'chat_sessions' AS table_name, dt, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM chat_sessions GROUP BY ALL) g GROUP BY dt
UNION ALL
SELECT 'chat_messages' AS table_name, dt, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM chat_messages GROUP BY ALL) g GROUP BY dt
UNION ALL
SELECT 'workitem_messages' AS table_name, dt, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM workitem_messages GROUP BY ALL) g GROUP BY dt
UNION ALL
SELECT 'user_logins' AS table_name, dt, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM user_logins GROUP BY ALL) g GROUP BY dt
UNION ALL
SELECT 'feed_actions' AS table_name, dt, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM feed_actions GROUP BY ALL) g GROUP BY dt
)
SELECT table_name, dt, rows::BIGINT AS rows, distinct_rows, (rows - distinct_rows)::BIGINT AS extra_copies, repeated_groups FROM c
