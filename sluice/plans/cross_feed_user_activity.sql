-- Per day and user: requests, logins, replies, receipts, likes and distinct feeds touched.
WITH r AS (
    SELECT dt AS day, eid AS tenant_id, employee_id AS user_id, 'request' AS kind, CAST(NULL AS BIGINT) AS feed FROM server_actions
    UNION ALL SELECT dt, enterprise_id, user_id, 'login', NULL FROM user_logins
    UNION ALL SELECT dt, eid, employee_id, feed_kind, p_feed_id FROM feed_actions
)
SELECT day, tenant_id, user_id,
       count(*) FILTER (WHERE kind = 'request') AS requests, count(*) FILTER (WHERE kind = 'login') AS logins,
       count(*) FILTER (WHERE kind = 'reply') AS replies, count(*) FILTER (WHERE kind = 'receipt') AS receipts,
       count(*) FILTER (WHERE kind = 'like') AS likes, count(DISTINCT feed) AS feeds_touched
FROM r WHERE tenant_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2, 3
