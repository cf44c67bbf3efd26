-- Error rate of API calls per day and cleaned application id.
WITH c AS (
    SELECT dt, CASE WHEN app_id IS NULL OR app_id = 'null' THEN '' ELSE app_id END AS app_id,
           count(*) AS calls, count(*) FILTER (WHERE error_code IS NULL) AS unknown,
           count(*) FILTER (WHERE error_code <> 0) AS errors
    FROM api_calls GROUP BY 1, 2
)
SELECT dt, app_id, calls, unknown, errors,
       CASE WHEN calls - unknown > 0 THEN errors / (calls - unknown) END AS error_rate
FROM c
