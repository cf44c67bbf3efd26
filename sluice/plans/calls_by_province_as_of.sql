-- API calls per call day and province of the tenant version valid on that day.
WITH c AS (
    SELECT strftime(_time AT TIME ZONE 'UTC', '%Y%m%d') AS day, enterprise_account AS acct, count(*) AS calls
    FROM api_calls WHERE _time IS NOT NULL GROUP BY 1, 2
),
j AS (
    SELECT c.*, v.enterprise_id, v.enterprise_province_desc,
           row_number() OVER (PARTITION BY c.day, c.acct ORDER BY v.sk_begin_date DESC NULLS LAST,
                              v.enterprise_id DESC NULLS LAST, v.enterprise_province_desc ASC NULLS LAST) AS rn
    FROM c LEFT JOIN tenant_versions v
      ON v.run_status = 2 AND v.enterprise_account = c.acct AND v.sk_begin_date <= c.day AND c.day <= v.sk_end_date
)
SELECT day, CASE WHEN coalesce(regexp_replace(enterprise_province_desc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') = '' THEN '(none)'
            ELSE regexp_replace(enterprise_province_desc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS province,
       sum(calls)::BIGINT AS calls, count(DISTINCT enterprise_id) AS tenants
FROM j WHERE rn = 1 GROUP BY 1, 2
