-- Share of each month's new users with a session in that month and each later one.
WITH p AS (SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs),
u AS (
    SELECT id, company_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM company_users, p
    WHERE CAST(created_at AS DATE) <= as_of AND NOT coalesce(contains(lower(email), '@staff.vendorhost.example'), false)
), grid AS (
    SELECT cohort, size, n FROM (SELECT cohort, count(*) AS size FROM u GROUP BY cohort), p,
           LATERAL (SELECT unnest(range(0, date_diff('month', cohort, as_of) + 1)) AS n)
), seen AS (
    SELECT u.cohort, date_diff('month', u.cohort, CAST(l.created_at AS DATE)) AS n, count(DISTINCT u.id) AS active
    FROM company_logs l JOIN u ON u.id = l.company_user_id AND u.company_id = l.company_id, p
    WHERE l.url = 'api/company/auth/me' AND CAST(l.created_at AS DATE) <= as_of GROUP BY 1, 2
)
SELECT g.cohort, CAST(g.n AS INTEGER) AS month_no, g.size AS cohort_users, coalesce(s.active, 0) AS active_users,
       CAST((coalesce(s.active, 0) * 2000 + g.size) // (g.size * 2) AS DOUBLE) / 10 AS retention_pct
FROM grid g LEFT JOIN seen s ON s.cohort = g.cohort AND s.n = g.n
