-- Login requests that tie to no registered user, with the reason.
WITH lg AS (
    SELECT DISTINCT id AS log_id, created_at, request_parameters AS rp FROM company_logs
    WHERE url = 'api/company/auth/login'
), x AS (
    SELECT log_id, created_at,
           coalesce(CASE WHEN json_valid(rp) THEN json_type(rp) END, '') = 'OBJECT' AS parsed,
           CASE WHEN coalesce(CASE WHEN json_valid(rp) THEN json_type(rp) END, '') = 'OBJECT' THEN json_extract_string(rp, '$.email') END AS email
    FROM lg
)
SELECT log_id, created_at, email,
       CASE WHEN NOT parsed THEN 'unparsable' WHEN email IS NULL THEN 'no_email' ELSE 'unknown_email' END AS reason
FROM x
WHERE NOT parsed OR email IS NULL
   OR NOT EXISTS (SELECT 1 FROM company_users u WHERE lower(trim(u.email)) = lower(trim(x.email)))
