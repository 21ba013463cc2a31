-- Distinct requests per company, day and decoded platform.
SELECT company_id, CAST(created_at AS DATE) AS day,
       CASE WHEN platform IS NULL THEN 'unknown' WHEN platform = 1 THEN 'web' WHEN platform = 2 THEN 'app'
            WHEN platform = 3 THEN 'iOS' WHEN platform = 4 THEN 'Windows' ELSE CAST(platform AS VARCHAR) END AS platform,
       count(DISTINCT id) AS requests
FROM company_logs GROUP BY ALL
