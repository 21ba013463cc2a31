-- One row per user (or company without users) with staff flag and login span.
WITH lg AS (
    SELECT CAST(created_at AS DATE) AS d,
           lower(trim(CASE WHEN coalesce(CASE WHEN json_valid(request_parameters) THEN json_type(request_parameters) END, '') = 'OBJECT'
                THEN json_extract_string(request_parameters, '$.email') END)) AS k
    FROM company_logs WHERE url = 'api/company/auth/login'
), span AS (
    SELECT k, min(d) AS first_login, max(d) AS last_login FROM lg WHERE k IS NOT NULL GROUP BY k
)
SELECT c.id AS company_id, c.name AS company_name, CAST(u.created_at AS DATE) AS registered_date,
       u.id AS user_id, u.name AS user_name,
       CASE WHEN contains(lower(u.email), '@staff.vendorhost.example') THEN 1 ELSE 0 END AS is_staff,
       CASE WHEN u.email IS NOT NULL AND NOT contains(lower(u.email), '@staff.vendorhost.example') THEN s.first_login END AS first_login,
       CASE WHEN u.email IS NOT NULL AND NOT contains(lower(u.email), '@staff.vendorhost.example') THEN s.last_login END AS last_login,
       (SELECT max(CAST(created_at AS DATE)) FROM company_logs) AS run_date
FROM companies c
LEFT JOIN company_users u ON u.company_id = c.id
LEFT JOIN span s ON s.k = lower(trim(u.email))
