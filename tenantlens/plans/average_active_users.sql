-- Per company and month with logins: user-days over days, Sunday user-weeks over calendar rows.
WITH lg AS (
    SELECT DISTINCT u.company_id, u.id AS user_id, CAST(l.created_at AS DATE) AS d
    FROM company_logs l
    JOIN company_users u ON lower(trim(u.email)) = lower(trim(
        CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT'
             THEN json_extract_string(l.request_parameters, '$.email') END))
    WHERE l.url = 'api/company/auth/login' AND NOT contains(lower(u.email), '@staff.vendorhost.example')
), g AS (
    SELECT company_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS user_days,
           count(DISTINCT CAST(user_id AS VARCHAR) || '_' || CAST(CAST(d - INTERVAL (dayofweek(d)) DAY AS DATE) AS VARCHAR)) AS user_weeks
    FROM lg GROUP BY ALL
)
SELECT company_id, month, user_days, user_days / datediff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE)) AS daily_avg,
       user_weeks,
       user_weeks / ((isodow(month) - 1 + datediff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE)) + 6) // 7) AS weekly_avg
FROM g
