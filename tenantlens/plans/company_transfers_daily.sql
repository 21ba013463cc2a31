-- Company-scope import/export requests per company, day and operation, booked to the representative area.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS run_date FROM company_logs
), req AS (
    SELECT DISTINCT l.id, l.company_id, regexp_extract(l.url, '[^/]*$') AS operation, CAST(l.created_at AS DATE) AS day
    FROM company_logs l JOIN endpoints e ON e.url = l.url CROSS JOIN p
    WHERE e.scope = 'company'
      AND CAST(l.created_at AS DATE) BETWEEN CAST(p.run_date - INTERVAL 1 YEAR AS DATE) AND p.run_date
), rep AS (
    SELECT c.id AS company_id,
           (SELECT min(a.id) FROM plant_areas a
             WHERE a.plant_id = (SELECT min(pl.id) FROM plants pl WHERE pl.company_id = c.id)) AS area_id
    FROM companies c
)
SELECT r.company_id, rep.area_id, r.day, r.operation, count(*) AS count
FROM req r LEFT JOIN rep ON rep.company_id = r.company_id
GROUP BY ALL
