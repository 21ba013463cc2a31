-- Area (registered + recovered) x Monday week for a year: company session users and new objects.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), b AS (
    SELECT CAST(date_trunc('week', CAST(as_of - INTERVAL 1 YEAR AS DATE)) AS DATE) AS first_wk,
           CAST(date_trunc('week', as_of) AS DATE) AS last_wk FROM p
), hier AS (
    SELECT c.id AS company_id, c.name AS company_name, pl.id AS plant_id, pl.name AS plant_name,
           a.id AS area_id, a.name AS area_name
    FROM companies c LEFT JOIN plants pl ON c.id = pl.company_id LEFT JOIN plant_areas a ON pl.id = a.plant_id
), area_set AS (
    SELECT company_id, company_name, area_id, area_name FROM (
        SELECT * FROM hier WHERE area_id IS NOT NULL
        UNION
        SELECT DISTINCT h.company_id, h.company_name, h.plant_id, h.plant_name, o.plant_area_id,
               h.plant_name || CAST(o.plant_area_id AS VARCHAR)
        FROM hier h JOIN company_users u ON u.company_id = h.company_id
        JOIN area_objects o ON o.company_user_id = u.id AND o.kind = 'marker'
        WHERE h.area_id IS NULL AND o.plant_area_id IS NOT NULL)
), weeks AS (
    SELECT CAST(unnest(generate_series(first_wk, last_wk, INTERVAL 7 DAY)) AS DATE) AS week_start FROM b
), su AS (
    SELECT company_id, CAST(date_trunc('week', created_at) AS DATE) AS wk, count(DISTINCT company_user_id) AS users
    FROM company_logs
    WHERE url = 'api/company/auth/me' AND company_id IS NOT NULL AND company_user_id IS NOT NULL
    GROUP BY ALL
), ob AS (
    SELECT plant_area_id AS area_id, CAST(date_trunc('week', created_at) AS DATE) AS wk,
           nullif(count(*) FILTER (WHERE kind = 'marker'), 0) AS markers,
           nullif(count(*) FILTER (WHERE kind = 'machine'), 0) AS machines,
           nullif(count(*) FILTER (WHERE kind = 'measurement'), 0) AS measurements,
           nullif(count(*) FILTER (WHERE kind = 'simulation'), 0) AS simulations
    FROM area_objects GROUP BY ALL
)
SELECT s.company_id, s.company_name, s.area_id, s.area_name, w.week_start, su.users,
       ob.markers, ob.machines, ob.measurements, ob.simulations
FROM area_set s CROSS JOIN weeks w
LEFT JOIN su ON su.company_id = s.company_id AND su.wk = w.week_start
LEFT JOIN ob ON ob.area_id = s.area_id AND ob.wk = w.week_start
