-- Requests per company and month split into staff, unknown-user and other requests.
WITH l AS (
    SELECT DISTINCT id, company_id, company_user_id, CAST(date_trunc('month', created_at) AS DATE) AS month
    FROM company_logs WHERE company_id IS NOT NULL
)
SELECT l.company_id, l.month,
       count(*) FILTER (WHERE u.id IS NOT NULL AND coalesce(contains(lower(u.email), '@staff.vendorhost.example'), false)) AS staff_requests,
       count(*) FILTER (WHERE u.id IS NULL) AS unknown_requests,
       count(*) FILTER (WHERE u.id IS NOT NULL AND NOT coalesce(contains(lower(u.email), '@staff.vendorhost.example'), false)) AS other_requests
FROM l LEFT JOIN company_users u ON u.id = l.company_user_id
GROUP BY ALL
