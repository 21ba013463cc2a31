-- Distinct registered session users per company and day.
SELECT l.company_id, CAST(l.created_at AS DATE) AS day, count(DISTINCT l.company_user_id) AS users
FROM company_logs l
JOIN company_users u ON u.id = l.company_user_id AND u.company_id = l.company_id
WHERE l.url = 'api/company/auth/me'
GROUP BY ALL
