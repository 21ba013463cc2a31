-- Distinct session users per company and Monday week, all history.
SELECT company_id, CAST(date_trunc('week', created_at) AS DATE) AS period_start,
       count(DISTINCT company_user_id) AS users
FROM company_logs
WHERE url = 'api/company/auth/me' AND company_id IS NOT NULL AND company_user_id IS NOT NULL
GROUP BY ALL
