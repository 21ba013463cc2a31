-- Logins of the trailing year with platform and notice checks on the user's first login of the day.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), lg AS (
    SELECT DISTINCT l.id AS log_id, l.created_at, l.platform,
           CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT'
                THEN json_extract_string(l.request_parameters, '$.email') END AS email
    FROM company_logs l, p
    WHERE l.url = 'api/company/auth/login'
      AND CAST(l.created_at AS DATE) BETWEEN CAST(p.as_of - INTERVAL 1 YEAR AS DATE) AND p.as_of
), res AS (
    SELECT lg.*, u.id AS user_id, CAST(lg.created_at AS DATE) AS login_date
    FROM lg LEFT JOIN company_users u ON lower(trim(u.email)) = lower(trim(lg.email))
), ranked AS (
    SELECT res.*, row_number() OVER (PARTITION BY user_id, login_date ORDER BY created_at, log_id) AS rn
    FROM res
), notices AS (
    SELECT company_user_id AS user_id, CAST(created_at AS DATE) AS d, count(DISTINCT id) AS n
    FROM company_logs WHERE url = 'api/company/get_information_list' GROUP BY 1, 2
)
SELECT r.user_id, r.login_date,
       CASE WHEN r.platform IS NULL THEN 'unknown' WHEN r.platform = 1 THEN 'web' WHEN r.platform = 2 THEN 'app'
            ELSE CAST(r.platform AS VARCHAR) END AS platform,
       CAST(CASE WHEN r.user_id IS NOT NULL AND r.rn = 1 THEN coalesce(n.n, 0) ELSE 0 END AS BIGINT) AS notice_checks
FROM ranked r LEFT JOIN notices n ON n.user_id = r.user_id AND n.d = r.login_date
