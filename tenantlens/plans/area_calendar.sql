-- Hierarchy rows (area-less ones included) x 365 days ending at the run date.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS run_date FROM company_logs
), days AS (
    SELECT CAST(unnest(generate_series(p.run_date - INTERVAL 364 DAY, p.run_date, INTERVAL 1 DAY)) AS DATE) AS day FROM p
)
SELECT c.id AS company_id, c.name AS company_name, a.id AS area_id, a.name AS area_name, days.day
FROM companies c
LEFT JOIN plants pl ON c.id = pl.company_id
LEFT JOIN plant_areas a ON pl.id = a.plant_id
CROSS JOIN days
