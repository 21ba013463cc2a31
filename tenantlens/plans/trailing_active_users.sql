-- Distinct registered session users per company in the trailing day, 8-date week and month.
WITH params AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), ev AS (
    SELECT l.company_id, l.company_user_id, CAST(l.created_at AS DATE) AS d
    FROM company_logs l
    WHERE l.url = 'api/company/auth/me'
      AND EXISTS (SELECT 1 FROM company_users u WHERE u.id = l.company_user_id AND u.company_id = l.company_id)
)
SELECT company_id,
       count(DISTINCT CASE WHEN d = as_of THEN company_user_id END) AS day_users,
       count(DISTINCT CASE WHEN d BETWEEN as_of - INTERVAL 7 DAY AND as_of THEN company_user_id END) AS week_users,
       count(DISTINCT company_user_id) AS month_users
FROM ev, params
WHERE d BETWEEN as_of - INTERVAL 1 MONTH AND as_of
GROUP BY company_id
