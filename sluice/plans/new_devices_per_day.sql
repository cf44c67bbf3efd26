-- Devices logging in for the first time, and devices active, per tenant and UTC day.
WITH a AS (
    SELECT DISTINCT enterprise_id, device_id, strftime(time AT TIME ZONE 'UTC', '%Y%m%d') AS day
    FROM user_logins
    WHERE enterprise_id IS NOT NULL AND time IS NOT NULL AND device_id IS NOT NULL
      AND device_id NOT IN ('', 'null', 'NULL')
),
f AS (SELECT enterprise_id, device_id, min(day) AS first_day FROM a GROUP BY 1, 2)
SELECT a.day, a.enterprise_id, count(*) FILTER (WHERE a.day = f.first_day) AS new_devices, count(*) AS active_devices
FROM a JOIN f USING (enterprise_id, device_id) GROUP BY 1, 2
