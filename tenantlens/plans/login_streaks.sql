-- Per non-staff user: login days in the trailing year, longest and current run of consecutive login days.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of, CAST(max(CAST(created_at AS DATE)) - INTERVAL 1 YEAR AS DATE) AS first_d
    FROM company_logs
), lg AS (
    SELECT DISTINCT u.company_id, u.id AS user_id, CAST(l.created_at AS DATE) AS d
    FROM company_logs l, p
    JOIN company_users u ON lower(trim(u.email)) = lower(trim(
        CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT'
             THEN json_extract_string(l.request_parameters, '$.email') END))
    WHERE l.url = 'api/company/auth/login' AND NOT contains(lower(u.email), '@staff.vendorhost.example')
      AND CAST(l.created_at AS DATE) BETWEEN p.first_d AND p.as_of
), starts AS (
    SELECT a.company_id, a.user_id, a.d AS start_d FROM lg a
    WHERE NOT EXISTS (SELECT 1 FROM lg b WHERE b.user_id = a.user_id AND b.company_id IS NOT DISTINCT FROM a.company_id
                                          AND b.d = a.d - 1)
), runs AS (
    SELECT s.company_id, s.user_id, s.start_d,
           (SELECT min(e.d) FROM lg e
             WHERE e.user_id = s.user_id AND e.company_id IS NOT DISTINCT FROM s.company_id AND e.d >= s.start_d
               AND NOT EXISTS (SELECT 1 FROM lg n WHERE n.user_id = e.user_id
                                 AND n.company_id IS NOT DISTINCT FROM e.company_id AND n.d = e.d + 1)) AS end_d
    FROM starts s
), sized AS (
    SELECT company_id, user_id, end_d, CAST(end_d - start_d + 1 AS BIGINT) AS n FROM runs
)
SELECT company_id, user_id, CAST(sum(n) AS BIGINT) AS login_days, max(n) AS longest_streak,
       arg_max(end_d, n * 100000 + (end_d - DATE '1970-01-01')) AS longest_streak_end,
       CAST(coalesce(max(CASE WHEN end_d = (SELECT as_of FROM p) THEN n END), 0) AS BIGINT) AS current_streak,
       max(end_d) AS last_login
FROM sized GROUP BY company_id, user_id
