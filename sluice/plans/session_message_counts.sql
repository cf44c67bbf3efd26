-- Messages, senders and first/last message time per chat session and day.
WITH m AS (
    SELECT dt, session_id, employee_id, general_message_time AS t, 1 AS g FROM chat_messages
    UNION ALL
    SELECT dt, session_id, employee_id, igt_message_time AS t, 0 AS g FROM workitem_messages
)
SELECT dt, session_id, sum(g)::BIGINT AS general, sum(1 - g)::BIGINT AS workitem, count(*) AS messages,
       count(DISTINCT employee_id) AS senders, min(t) AS first_time, max(t) AS last_time
FROM m WHERE session_id IS NOT NULL AND session_id <> '' GROUP BY 1, 2
