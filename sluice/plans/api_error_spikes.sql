-- Application hours whose errors reach 10 and three times the mean of the 24 preceding hours.
WITH per_hour AS (
    SELECT CASE WHEN app_id IS NULL OR app_id = 'null' THEN '' ELSE app_id END AS app_id,
           strptime(dt || hr, '%Y%m%d%H') AS h,
           count(*) FILTER (WHERE error_code IS NOT NULL AND error_code <> 0) AS errors
    FROM api_calls GROUP BY 1, 2
),
span AS (SELECT app_id, min(h) AS lo, max(h) AS hi FROM per_hour GROUP BY 1),
grid AS (SELECT app_id, unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM span),
full_grid AS (
    SELECT g.app_id, g.h, coalesce(p.errors, 0) AS errors
    FROM grid g LEFT JOIN per_hour p ON p.app_id = g.app_id AND p.h = g.h
),
scored AS (
    SELECT *, avg(errors) OVER (PARTITION BY app_id ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS baseline
    FROM full_grid
)
SELECT app_id, strftime(h, '%Y%m%d') AS dt, strftime(h, '%H') AS hr, errors, baseline
FROM scored WHERE errors >= 10 AND baseline IS NOT NULL AND errors >= 3 * baseline
