-- Activity sessions per user: a gap of more than 30 minutes starts a new one.
WITH e AS (
    SELECT eid, employee_id, visit_time, action FROM server_actions
    WHERE eid IS NOT NULL AND employee_id IS NOT NULL AND visit_time IS NOT NULL
),
g AS (
    SELECT *, lag(visit_time) OVER (PARTITION BY eid, employee_id ORDER BY visit_time) AS prev FROM e
),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR visit_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY eid, employee_id ORDER BY visit_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g
)
SELECT eid, employee_id, min(visit_time) AS session_start, max(visit_time) AS session_end,
       count(*) AS requests, count(DISTINCT action) AS distinct_actions
FROM s GROUP BY eid, employee_id, sid
