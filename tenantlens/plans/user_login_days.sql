-- Distinct (user, login date) in the trailing year, unknown users as NULL.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), lg AS (
    SELECT l.created_at,
           CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT'
                THEN json_extract_string(l.request_parameters, '$.email') END AS email
    FROM company_logs l, p
    WHERE l.url = 'api/company/auth/login'
      AND CAST(l.created_at AS DATE) BETWEEN CAST(p.as_of - INTERVAL 1 YEAR AS DATE) AND p.as_of
)
SELECT DISTINCT u.id AS user_id, CAST(lg.created_at AS DATE) AS login_date
FROM lg LEFT JOIN company_users u ON lower(trim(u.email)) = lower(trim(lg.email))
