-- Records the checked feeds would refuse, per day, feed and reason, with values that would be cut.
-- Only the generic query feed can fail: its login rows keep the reserved user_id name.
SELECT dt, 'sql_events' AS feed, 'bad_property_name' AS reason, count(*) AS records,
       sum(CAST(coalesce(length(client_version) > 8191, false) AS INTEGER) + CAST(coalesce(length(device_id) > 8191, false) AS INTEGER) + CAST(coalesce(length(ip) > 8191, false) AS INTEGER) + CAST(coalesce(length(os_version) > 8191, false) AS INTEGER) + CAST(coalesce(length(date_version) > 8191, false) AS INTEGER) + CAST(coalesce(length(mobile) > 8191, false) AS INTEGER) + CAST(coalesce(length(enterprise_account) > 8191, false) AS INTEGER) + CAST(coalesce(length(account) > 8191, false) AS INTEGER) + CAST(coalesce(length(action) > 8191, false) AS INTEGER) + CAST(coalesce(length(dt) > 8191, false) AS INTEGER))::BIGINT AS truncated_values
FROM user_logins WHERE user_id IS NOT NULL AND dt IS NOT NULL GROUP BY dt
