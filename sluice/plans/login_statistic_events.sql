-- Statistic events of every login statistics row, keyed by its date.
SELECT coalesce(dt, '19700101') AS distinct_id, 'b_user_login_statistic' AS event,
       coalesce(business_code, '') AS business_code, coalesce(platform, -10000) AS platform,
       coalesce(client_version, '') AS client_version, coalesce(os_version, '') AS os_version,
       coalesce(total_count, -10000) AS total_count, coalesce(dt, '19700101') AS dt
FROM login_stats
