-- Profiles assembled from the current dimension versions and the newest day of partner and account snapshots.
WITH run AS (SELECT max(dt) AS d FROM partners),
dept AS (SELECT DISTINCT enterprise_id, seller_account_dept_name AS dept_name FROM partners, run WHERE dt = run.d AND seller_account_dept_name <> ''),
rollout AS (SELECT DISTINCT enterprise_id FROM rollout_members),
accounts AS (SELECT DISTINCT enterprise_id, enable_account_num FROM account_counts, run WHERE dt = run.d AND enable_account_num IS NOT NULL),
base AS (SELECT * FROM tenant_versions WHERE sk_end_date = '29990101'),
m AS (
    SELECT regexp_extract(registe_time,
             '^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{1,2}:\d{2}:\d{2})\s+(\S+)\s+(\d{4})\s*$',
             ['mon', 'day', 'clock', 'zone', 'year']) AS p, *
    FROM base
)
SELECT CAST(m.enterprise_id AS VARCHAR) AS distinct_id, 'profile_set' AS type,
       nullif(m.enterprise_account, '') AS enterprise_account, m.account_total_amount, m.company_scale_desc,
       m.enterprise_city, m.enterprise_group_desc, m.enterprise_province_desc, m.enterprise_source_desc,
       m.enterprise_type_desc, m.industry1_desc, m.industry2_desc, m.industry3_desc,
       try_strptime(p.year || ' ' || p.mon || ' ' || lpad(p.day, 2, '0') || ' ' || lpad(p.clock, 8, '0') || ' ' ||
                    CASE upper(p.zone) WHEN 'CST' THEN '+0800' WHEN 'UTC' THEN '+0000' WHEN 'GMT' THEN '+0000'
                         WHEN 'GMT+08:00' THEN '+0800' END, '%Y %b %d %H:%M:%S %z') AS reg_time,
       m.run_status_desc, m.vendor_id,
       try_strptime(m.app_start_time || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS app_start_time,
       dept.dept_name, CASE WHEN rollout.enterprise_id IS NULL THEN 'N' ELSE 'Y' END AS is_gray,
       CAST(coalesce(accounts.enable_account_num, 0) AS INTEGER) AS enable_account_num
FROM m LEFT JOIN dept ON dept.enterprise_id = m.enterprise_id
LEFT JOIN accounts ON accounts.enterprise_id = m.enterprise_id
LEFT JOIN rollout ON rollout.enterprise_id = m.enterprise_id
