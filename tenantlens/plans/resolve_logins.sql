-- Distinct login requests with every user whose e-mail matches the payload e-mail.
WITH lg AS (
    SELECT DISTINCT id AS log_id, created_at,
           CASE WHEN coalesce(CASE WHEN json_valid(request_parameters) THEN json_type(request_parameters) END, '') = 'OBJECT'
                THEN json_extract_string(request_parameters, '$.email') END AS email
    FROM company_logs WHERE url = 'api/company/auth/login'
)
SELECT lg.log_id, lg.created_at, lg.email, u.id AS user_id, u.company_id
FROM lg LEFT JOIN company_users u ON lower(trim(u.email)) = lower(trim(lg.email))
