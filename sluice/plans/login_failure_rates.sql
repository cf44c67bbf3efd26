-- Failed share of logins with a known outcome per day, platform and client version.
WITH c AS (
    SELECT dt, platform, coalesce(client_version, '') AS client_version, count(*) AS logins,
           count(*) FILTER (WHERE business_code IS NULL) AS unknown,
           count(*) FILTER (WHERE business_code <> 0) AS failed
    FROM user_logins GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN logins - unknown > 0 THEN failed / (logins - unknown) END AS failure_rate FROM c
