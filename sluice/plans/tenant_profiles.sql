-- Profiles of the wide tenant table: ids as text, blank accounts NULL, text registration dates parsed (CST = UTC+8).
WITH m AS (
    SELECT regexp_extract(reg_time,
             '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{1,2}:\d{2}:\d{2})\s+(\S+)\s+(\d{4})\s*$',
             ['mon', 'day', 'clock', 'zone', 'year']) AS p, *
    FROM tenant_wide WHERE enterprise_id IS NOT NULL
)
SELECT CAST(enterprise_id AS VARCHAR) AS distinct_id, 'profile_set' AS type,
       nullif(enterprise_account, '') AS enterprise_account, account_total_amount, company_scale_desc,
       enterprise_city, enterprise_group_desc, enterprise_province_desc, enterprise_source_desc, enterprise_type_desc,
       industry1_desc, industry2_desc, industry3_desc,
       try_strptime(p.year || ' ' || p.mon || ' ' || lpad(p.day, 2, '0') || ' ' || lpad(p.clock, 8, '0') || ' ' ||
                    CASE upper(p.zone) WHEN 'CST' THEN '+0800' WHEN 'UTC' THEN '+0000' WHEN 'GMT' THEN '+0000'
                         WHEN 'GMT+08:00' THEN '+0800' END, '%Y %b %d %H:%M:%S %z') AS reg_time,
       run_status_desc, vendor_id, app_start_time, dept_name, is_gray, enable_account_num, crm_quota_num,
       crm_open_num, crm_active_daily, crm_active_weekly, pau_active_daily, huiju_order_prd, crm_industry_desc,
       crm_active_monthly, crm_active_lost_weekly, crm_active_lost_monthly
FROM m
