-- Non-staff users without a session in the 90 days ending at the newest log date.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), s AS (
    SELECT company_id, company_user_id, max(CAST(created_at AS DATE)) AS last_session
    FROM company_logs, p
    WHERE url = 'api/company/auth/me' AND company_id IS NOT NULL AND company_user_id IS NOT NULL
      AND CAST(created_at AS DATE) <= p.as_of
    GROUP BY ALL
)
SELECT u.company_id, u.id AS user_id, s.last_session
FROM company_users u CROSS JOIN p
LEFT JOIN s ON s.company_id = u.company_id AND s.company_user_id = u.id
WHERE NOT coalesce(contains(lower(u.email), '@staff.vendorhost.example'), false)
  AND (s.last_session IS NULL OR s.last_session < p.as_of - 89)
