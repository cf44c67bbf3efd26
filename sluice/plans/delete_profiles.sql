-- One profile delete per tenant id without an active open-ended version.
SELECT CAST(enterprise_id AS VARCHAR) AS distinct_id, 'profile_delete' AS type
FROM tenant_versions GROUP BY enterprise_id
HAVING NOT bool_or(coalesce(sk_end_date = '29990101' AND run_status = 2, false))
