-- Users of each day's cohort who log in again a number of days later.
WITH a AS (
    SELECT DISTINCT enterprise_id, user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day
    FROM user_logins WHERE enterprise_id IS NOT NULL AND user_id IS NOT NULL AND time IS NOT NULL
),
f AS (SELECT enterprise_id, user_id, min(day) AS first_day FROM a GROUP BY 1, 2),
size AS (SELECT first_day, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT strftime(f.first_day, '%Y%m%d') AS cohort_day, CAST(a.day - f.first_day AS INT) AS days_since,
       count(*) AS users, any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM a JOIN f USING (enterprise_id, user_id) JOIN size USING (first_day) GROUP BY 1, 2
