-- Distinct active users and requests per tenant per UTC activity day.
SELECT strftime(visit_time AT TIME ZONE 'UTC', '%Y%m%d') AS day, eid,
       count(DISTINCT employee_id) AS active_users, count(*) AS requests
FROM server_actions
WHERE eid IS NOT NULL AND employee_id IS NOT NULL AND visit_time IS NOT NULL
GROUP BY 1, 2
