-- Registered area x Sunday-start week for a year, labelled by the following Monday.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), b AS (
    SELECT CAST(as_of - INTERVAL 1 YEAR AS DATE) AS d0, as_of FROM p
), b2 AS (
    SELECT CAST(d0 - INTERVAL (dayofweek(d0)) DAY AS DATE) AS first_wk,
           CAST(as_of - INTERVAL (dayofweek(as_of)) DAY AS DATE) AS last_wk FROM b
), area_set AS (
    SELECT c.id AS company_id, c.name AS company_name, a.id AS area_id, a.name AS area_name
    FROM companies c JOIN plants pl ON c.id = pl.company_id JOIN plant_areas a ON pl.id = a.plant_id
), weeks AS (
    SELECT CAST(unnest(generate_series(first_wk, last_wk, INTERVAL 7 DAY)) AS DATE) AS wk FROM b2
), su AS (
    SELECT company_id, CAST(CAST(created_at AS DATE) - INTERVAL (dayofweek(created_at)) DAY AS DATE) AS wk,
           count(DISTINCT company_user_id) AS users
    FROM company_logs
    WHERE url = 'api/company/auth/me' AND company_id IS NOT NULL AND company_user_id IS NOT NULL
    GROUP BY ALL
), ob AS (
    SELECT plant_area_id AS area_id, CAST(CAST(created_at AS DATE) - INTERVAL (dayofweek(created_at)) DAY AS DATE) AS wk,
           nullif(count(*) FILTER (WHERE kind = 'marker'), 0) AS markers,
           nullif(count(*) FILTER (WHERE kind = 'machine'), 0) AS machines,
           nullif(count(*) FILTER (WHERE kind = 'measurement'), 0) AS measurements,
           nullif(count(*) FILTER (WHERE kind = 'simulation'), 0) AS simulations
    FROM area_objects GROUP BY ALL
)
SELECT s.company_id, s.company_name, s.area_id, s.area_name, CAST(w.wk + INTERVAL 1 DAY AS DATE) AS week_start,
       su.users, ob.markers, ob.machines, ob.measurements, ob.simulations
FROM area_set s CROSS JOIN weeks w
LEFT JOIN su ON su.company_id = s.company_id AND su.wk = w.wk
LEFT JOIN ob ON ob.area_id = s.area_id AND ob.wk = w.wk
