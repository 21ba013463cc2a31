-- First and last login date and login days per registered user.
WITH lg AS (
    SELECT CAST(created_at AS DATE) AS d,
           CASE WHEN coalesce(CASE WHEN json_valid(request_parameters) THEN json_type(request_parameters) END, '') = 'OBJECT'
                THEN json_extract_string(request_parameters, '$.email') END AS email
    FROM company_logs WHERE url = 'api/company/auth/login'
)
SELECT u.id AS user_id, min(lg.d) AS first_login, max(lg.d) AS last_login, count(DISTINCT lg.d) AS login_days
FROM company_users u JOIN lg ON lower(trim(u.email)) = lower(trim(lg.email))
GROUP BY u.id
