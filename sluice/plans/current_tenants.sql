-- Distinct open-ended tenant versions, whatever their status.
SELECT DISTINCT enterprise_id, enterprise_account, run_status FROM tenant_versions WHERE sk_end_date = '29990101'
