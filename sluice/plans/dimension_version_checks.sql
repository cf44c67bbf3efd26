-- Findings per tenant id: missing fields, bad dates, reversed ranges, overlapping versions, repeated rows.
WITH v AS (
    SELECT *, row_number() OVER () AS rid,
           sk_begin_date IS NOT NULL AND regexp_full_match(sk_begin_date, '[0-9]{8}')
             AND strftime(try_strptime(sk_begin_date, '%Y%m%d'), '%Y%m%d') = sk_begin_date AS vb,
           sk_end_date IS NOT NULL AND regexp_full_match(sk_end_date, '[0-9]{8}')
             AND strftime(try_strptime(sk_end_date, '%Y%m%d'), '%Y%m%d') = sk_end_date AS ve
    FROM tenant_versions
),
f AS (
    SELECT enterprise_id,
           count(*) FILTER (WHERE coalesce(enterprise_account, '') = '' OR sk_begin_date IS NULL
                            OR sk_end_date IS NULL OR run_status IS NULL) AS missing_field,
           count(*) FILTER (WHERE (sk_begin_date IS NOT NULL AND NOT coalesce(vb, false))
                            OR (sk_end_date IS NOT NULL AND NOT coalesce(ve, false))) AS bad_date,
           count(*) FILTER (WHERE coalesce(vb AND ve AND sk_end_date < sk_begin_date, false)) AS end_before_begin
    FROM v GROUP BY 1
),
ok AS (SELECT * FROM v WHERE coalesce(vb AND ve AND sk_begin_date <= sk_end_date, false)),
pairs AS (
    SELECT a.enterprise_id, count(*) AS overlap
    FROM ok a JOIN ok b ON a.enterprise_id = b.enterprise_id AND a.rid < b.rid
     AND a.sk_begin_date <= b.sk_end_date AND b.sk_begin_date <= a.sk_end_date
    WHERE NOT (a.enterprise_account IS NOT DISTINCT FROM b.enterprise_account
           AND a.sk_begin_date IS NOT DISTINCT FROM b.sk_begin_date AND a.sk_end_date IS NOT DISTINCT FROM b.sk_end_date
           AND a.run_status IS NOT DISTINCT FROM b.run_status AND a.run_status_desc IS NOT DISTINCT FROM b.run_status_desc
           AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND a.registe_time IS NOT DISTINCT FROM b.registe_time
           AND a.app_start_time IS NOT DISTINCT FROM b.app_start_time
           AND a.account_total_amount IS NOT DISTINCT FROM b.account_total_amount
           AND a.company_scale_desc IS NOT DISTINCT FROM b.company_scale_desc
           AND a.enterprise_city IS NOT DISTINCT FROM b.enterprise_city
           AND a.enterprise_group_desc IS NOT DISTINCT FROM b.enterprise_group_desc
           AND a.enterprise_province_desc IS NOT DISTINCT FROM b.enterprise_province_desc
           AND a.enterprise_source_desc IS NOT DISTINCT FROM b.enterprise_source_desc
           AND a.enterprise_type_desc IS NOT DISTINCT FROM b.enterprise_type_desc
           AND a.industry1_desc IS NOT DISTINCT FROM b.industry1_desc
           AND a.industry2_desc IS NOT DISTINCT FROM b.industry2_desc
           AND a.industry3_desc IS NOT DISTINCT FROM b.industry3_desc)
    GROUP BY 1
),
rep AS (
    SELECT enterprise_id, sum(n - 1) AS repeated_row
    FROM (SELECT enterprise_id, enterprise_account, sk_begin_date, sk_end_date, run_status, run_status_desc, vendor_id,
                 registe_time, app_start_time, account_total_amount, company_scale_desc, enterprise_city,
                 enterprise_group_desc, enterprise_province_desc, enterprise_source_desc, enterprise_type_desc,
                 industry1_desc, industry2_desc, industry3_desc, count(*) AS n
          FROM tenant_versions GROUP BY ALL) g
    GROUP BY 1
),
ids AS (SELECT DISTINCT enterprise_id FROM tenant_versions),
wide AS (
    SELECT ids.enterprise_id, coalesce(f.missing_field, 0) AS missing_field, coalesce(f.bad_date, 0) AS bad_date,
           coalesce(f.end_before_begin, 0) AS end_before_begin, coalesce(pairs.overlap, 0) AS overlap,
           coalesce(rep.repeated_row, 0) AS repeated_row
    FROM ids LEFT JOIN f USING (enterprise_id) LEFT JOIN pairs USING (enterprise_id) LEFT JOIN rep USING (enterprise_id)
),
long AS (
    UNPIVOT wide ON missing_field, bad_date, end_before_begin, overlap, repeated_row INTO NAME problem VALUE count
)
SELECT enterprise_id, problem, count::BIGINT AS count FROM long WHERE count > 0
