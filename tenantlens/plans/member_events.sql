-- Distinct session requests of registered members of the logged company.
SELECT DISTINCT l.id, l.company_id, l.company_user_id, l.created_at
FROM company_logs l
JOIN company_users u ON u.id = l.company_user_id AND u.company_id = l.company_id
WHERE l.url = 'api/company/auth/me'
