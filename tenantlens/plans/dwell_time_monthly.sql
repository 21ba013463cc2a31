-- Per company and month: users, visits and minutes; 30 minutes without a request end a visit.
WITH r AS (
    SELECT DISTINCT id, company_id, company_user_id AS u, created_at AS ts FROM company_logs
    WHERE company_id IS NOT NULL AND company_user_id IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM r WINDOW w AS (PARTITION BY company_id, u ORDER BY ts, id)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY company_id, u ORDER BY ts, id) AS visit FROM marked
), v AS (
    SELECT company_id, u, visit, min(ts) AS first_at, max(ts) AS last_at FROM numbered GROUP BY ALL
)
SELECT company_id, CAST(date_trunc('month', first_at) AS DATE) AS month, count(DISTINCT u) AS users, count(*) AS visits,
       CAST(sum(date_diff('microsecond', first_at, last_at)) AS DOUBLE) / 60000000 AS dwell_minutes
FROM v GROUP BY 1, 2
