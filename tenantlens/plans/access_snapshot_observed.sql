-- Observed access snapshot: no membership test, widened denominator, area-less rows kept.
WITH params AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), hier AS (
    SELECT c.id AS company_id, c.name AS company_name, a.id AS area_id, a.name AS area_name
    FROM companies c
    LEFT JOIN plants p ON c.id = p.company_id
    LEFT JOIN plant_areas a ON p.id = a.plant_id
), ev AS (
    SELECT company_id, company_user_id, CAST(created_at AS DATE) AS d
    FROM company_logs
    WHERE url = 'api/company/auth/me' AND company_id IS NOT NULL AND company_user_id IS NOT NULL
), act AS (
    SELECT company_id,
           count(DISTINCT CASE WHEN d = as_of THEN company_user_id END) AS day_users,
           count(DISTINCT CASE WHEN d BETWEEN as_of - INTERVAL 7 DAY AND as_of THEN company_user_id END) AS week_users,
           count(DISTINCT CASE WHEN d BETWEEN as_of - INTERVAL 1 MONTH AND as_of THEN company_user_id END) AS month_users
    FROM ev, params
    GROUP BY company_id
), reg AS (
    SELECT company_id, count(*) AS n_users FROM (
        SELECT company_id, id AS user_id FROM company_users WHERE company_id IS NOT NULL
        UNION
        SELECT company_id, company_user_id FROM ev)
    GROUP BY company_id
), tot AS (
    SELECT plant_area_id AS area_id,
           nullif(count(*) FILTER (WHERE kind = 'marker'), 0) AS marker_total,
           nullif(count(*) FILTER (WHERE kind = 'machine'), 0) AS machine_total,
           nullif(count(*) FILTER (WHERE kind = 'measurement'), 0) AS measurement_total,
           nullif(count(*) FILTER (WHERE kind = 'simulation'), 0) AS simulation_total
    FROM area_objects GROUP BY plant_area_id
), fresh AS (
    SELECT (SELECT max(CAST(created_at AS DATE)) FROM company_logs) AS latest_log_date,
           (SELECT max(CAST(created_at AS DATE)) FROM area_objects WHERE kind = 'marker') AS latest_marker_date,
           (SELECT max(CAST(created_at AS DATE)) FROM area_objects WHERE kind = 'machine') AS latest_machine_date,
           (SELECT max(CAST(created_at AS DATE)) FROM area_objects WHERE kind = 'measurement') AS latest_measurement_date,
           (SELECT max(CAST(created_at AS DATE)) FROM area_objects WHERE kind = 'simulation') AS latest_simulation_date
)
SELECT params.as_of AS run_date, s.company_id, s.company_name, s.area_id, s.area_name,
       coalesce(act.day_users, 0) AS day_users,
       CASE WHEN reg.n_users > 0 THEN ((2000 * coalesce(act.day_users, 0) + reg.n_users) // (2 * reg.n_users)) / 10.0 END AS day_ratio,
       coalesce(act.week_users, 0) AS week_users,
       CASE WHEN reg.n_users > 0 THEN ((2000 * coalesce(act.week_users, 0) + reg.n_users) // (2 * reg.n_users)) / 10.0 END AS week_ratio,
       coalesce(act.month_users, 0) AS month_users,
       CASE WHEN reg.n_users > 0 THEN ((2000 * coalesce(act.month_users, 0) + reg.n_users) // (2 * reg.n_users)) / 10.0 END AS month_ratio,
       tot.marker_total, tot.machine_total, tot.measurement_total, tot.simulation_total,
       fresh.*
FROM hier s
CROSS JOIN params
CROSS JOIN fresh
LEFT JOIN act ON act.company_id = s.company_id
LEFT JOIN reg ON reg.company_id = s.company_id
LEFT JOIN tot ON tot.area_id = s.area_id
