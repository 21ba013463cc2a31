-- Company x month over the twelve months ending at the last complete month: login users and ratio.
WITH p AS (
    SELECT CAST(date_trunc('month', max(created_at)) - INTERVAL 1 MONTH AS DATE) AS last_m FROM company_logs
), r AS (
    SELECT CAST(last_m - INTERVAL 11 MONTH AS DATE) AS first_m, last_m FROM p
), lg AS (
    SELECT DISTINCT u.company_id, u.id AS user_id, CAST(date_trunc('month', l.created_at) AS DATE) AS m
    FROM company_logs l
    JOIN company_users u ON lower(trim(u.email)) = lower(trim(
        CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT'
             THEN json_extract_string(l.request_parameters, '$.email') END))
    WHERE l.url = 'api/company/auth/login' AND NOT contains(lower(u.email), '@staff.vendorhost.example')
), cnt AS (
    SELECT company_id, m, count(*) AS users FROM lg GROUP BY ALL
), comp AS (
    SELECT DISTINCT company_id FROM cnt, r WHERE m BETWEEN first_m AND last_m AND company_id IS NOT NULL
), months AS (
    SELECT CAST(unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS DATE) AS month FROM r
)
SELECT c.company_id, months.month, coalesce(a.users, 0) AS users,
       CASE WHEN coalesce(a.users, 0) > 0 AND coalesce(b.users, 0) > 0
            THEN (200 * a.users + b.users) // (2 * b.users) END AS ratio_pct
FROM comp c CROSS JOIN months
LEFT JOIN cnt a ON a.company_id = c.company_id AND a.m = months.month
LEFT JOIN cnt b ON b.company_id = c.company_id AND b.m = CAST(months.month - INTERVAL 1 MONTH AS DATE)
