-- Raw login counts against pre-aggregated statistics per (day, code, platform, client, os).
WITH raw AS (
    SELECT dt, coalesce(CAST(business_code AS VARCHAR), '') AS business_code, coalesce(platform, -10000) AS platform,
           coalesce(client_version, '') AS client_version, coalesce(os_version, '') AS os_version, count(*) AS raw_count
    FROM user_logins GROUP BY 1, 2, 3, 4, 5
),
st AS (
    SELECT dt, coalesce(business_code, '') AS business_code, coalesce(platform, -10000) AS platform,
           coalesce(client_version, '') AS client_version, coalesce(os_version, '') AS os_version,
           coalesce(sum(total_count), 0) AS stat_count
    FROM login_stats WHERE dt IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT coalesce(raw.dt, st.dt) AS dt, coalesce(raw.business_code, st.business_code) AS business_code,
       coalesce(raw.platform, st.platform) AS platform, coalesce(raw.client_version, st.client_version) AS client_version,
       coalesce(raw.os_version, st.os_version) AS os_version,
       coalesce(raw_count, 0)::BIGINT AS raw_count, coalesce(stat_count, 0)::BIGINT AS stat_count,
       (coalesce(raw_count, 0) - coalesce(stat_count, 0))::BIGINT AS difference
FROM raw FULL OUTER JOIN st USING (dt, business_code, platform, client_version, os_version)
