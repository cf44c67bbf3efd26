-- Login events of the newest login day plus every login statistics row, tagged by feed.
WITH run AS (SELECT max(dt) AS d FROM user_logins),
l AS (
    SELECT coalesce(client_version, '') AS client_version, coalesce(device_id, '') AS device_id, coalesce(ip, '') AS ip,
           coalesce(os_version, '') AS os_version, coalesce(date_version, '') AS date_version, coalesce(mobile, '') AS mobile,
           coalesce(enterprise_account, '') AS enterprise_account, coalesce(account, '') AS account,
           coalesce(action, '') AS action, coalesce(enterprise_id, -10000) AS enterprise_id,
           coalesce(platform, -10000) AS platform, coalesce(user_id, -10000) AS user_id,
           coalesce(business_code, -10000) AS business_code, coalesce(login_type, -10000) AS login_type,
           coalesce(time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
    FROM user_logins u, run WHERE u.dt = run.d
)
SELECT CAST(enterprise_id AS VARCHAR) AS distinct_id, 'b_user_login_cgi' AS event, client_version,
       device_id AS DeviceID, enterprise_id AS EnterpriseID, ip, os_version AS OSVersion, platform, date_version,
       time AS event_time, user_id AS UserID, CAST(business_code AS VARCHAR) AS business_code, login_type, mobile,
       enterprise_account, account, action, CAST(enterprise_id AS VARCHAR) || '_' || CAST(user_id AS VARCHAR) AS FullUserID
, CAST(NULL AS INTEGER) AS total_count, CAST(NULL AS VARCHAR) AS os_version,
       CAST(NULL AS VARCHAR) AS dt, 'login' AS feed
FROM l
UNION ALL
SELECT coalesce(dt, '19700101'), 'b_user_login_statistic', coalesce(client_version, ''), NULL, NULL, NULL, NULL,
       coalesce(platform, -10000), NULL, NULL, NULL, coalesce(business_code, ''), NULL, NULL, NULL, NULL, NULL, NULL,
       coalesce(total_count, -10000), coalesce(os_version, ''), coalesce(dt, '19700101'), 'statistic'
FROM login_stats
