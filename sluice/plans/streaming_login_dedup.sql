-- Login events of every distinct login row (exact repeats dropped), with the partition day.
WITH l AS (
    SELECT coalesce(client_version, '') AS client_version, coalesce(device_id, '') AS device_id, coalesce(ip, '') AS ip,
           coalesce(os_version, '') AS os_version, coalesce(date_version, '') AS date_version, coalesce(mobile, '') AS mobile,
           coalesce(enterprise_account, '') AS enterprise_account, coalesce(account, '') AS account,
           coalesce(action, '') AS action, coalesce(enterprise_id, -10000) AS enterprise_id,
           coalesce(platform, -10000) AS platform, coalesce(user_id, -10000) AS user_id,
           coalesce(business_code, -10000) AS business_code, coalesce(login_type, -10000) AS login_type,
           coalesce(time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time, dt
    FROM (SELECT DISTINCT * FROM user_logins) u
)
SELECT CAST(enterprise_id AS VARCHAR) AS distinct_id, 'b_user_login_cgi' AS event, client_version,
       device_id AS DeviceID, enterprise_id AS EnterpriseID, ip, os_version AS OSVersion, platform, date_version,
       time AS event_time, user_id AS UserID, CAST(business_code AS VARCHAR) AS business_code, login_type, mobile,
       enterprise_account, account, action, CAST(enterprise_id AS VARCHAR) || '_' || CAST(user_id AS VARCHAR) AS FullUserID, dt
FROM l
