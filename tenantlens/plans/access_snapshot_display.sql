-- Display snapshot over registered areas: counts and shares as text, newest object date.
WITH params AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), hier AS (
    SELECT c.id AS company_id, c.name AS company_name, a.id AS area_id, a.name AS area_name
    FROM companies c
    JOIN plants p ON c.id = p.company_id
    JOIN plant_areas a ON p.id = a.plant_id
), ev AS (
    SELECT l.company_id, l.company_user_id, CAST(l.created_at AS DATE) AS d
    FROM company_logs l
    WHERE l.url = 'api/company/auth/me'
      AND EXISTS (SELECT 1 FROM company_users u WHERE u.id = l.company_user_id AND u.company_id = l.company_id)
), act AS (
    SELECT company_id,
           count(DISTINCT CASE WHEN d = as_of THEN company_user_id END) AS day_users,
           count(DISTINCT CASE WHEN d BETWEEN as_of - INTERVAL 7 DAY AND as_of THEN company_user_id END) AS week_users,
           count(DISTINCT CASE WHEN d BETWEEN as_of - INTERVAL 1 MONTH AND as_of THEN company_user_id END) AS month_users
    FROM ev, params GROUP BY company_id
), reg AS (
    SELECT company_id, count(id) AS n_users FROM company_users GROUP BY company_id
), tot AS (
    SELECT plant_area_id AS area_id,
           count(*) FILTER (WHERE kind = 'marker') AS marker_total,
           count(*) FILTER (WHERE kind = 'machine') AS machine_total,
           count(*) FILTER (WHERE kind = 'measurement') AS measurement_total,
           count(*) FILTER (WHERE kind = 'simulation') AS simulation_total
    FROM area_objects GROUP BY plant_area_id
), base AS (
    SELECT s.*, coalesce(act.day_users, 0) AS du, coalesce(act.week_users, 0) AS wu, coalesce(act.month_users, 0) AS mu,
           reg.n_users, tot.*
    FROM hier s
    LEFT JOIN act ON act.company_id = s.company_id
    LEFT JOIN reg ON reg.company_id = s.company_id
    LEFT JOIN tot ON tot.area_id = s.area_id
)
SELECT params.as_of AS run_date, base.company_id, company_name, base.area_id, area_name,
       printf('%d users (%.1f%%)', du, coalesce(CASE WHEN n_users > 0 THEN ((2000 * du + n_users) // (2 * n_users)) / 10.0 END, 0.0)) AS day,
       printf('%d users (%.1f%%)', wu, coalesce(CASE WHEN n_users > 0 THEN ((2000 * wu + n_users) // (2 * n_users)) / 10.0 END, 0.0)) AS week,
       printf('%d users (%.1f%%)', mu, coalesce(CASE WHEN n_users > 0 THEN ((2000 * mu + n_users) // (2 * n_users)) / 10.0 END, 0.0)) AS month,
       printf('%d pcs', coalesce(marker_total, 0)) AS marker,
       printf('%d pcs', coalesce(machine_total, 0)) AS machine,
       printf('%d pcs', coalesce(measurement_total, 0)) AS measurement,
       printf('%d pcs', coalesce(simulation_total, 0)) AS simulation,
       (SELECT max(CAST(created_at AS DATE)) FROM company_logs) AS latest_log_date,
       (SELECT max(CAST(created_at AS DATE)) FROM area_objects WHERE kind IN ('marker', 'machine', 'measurement', 'simulation')) AS latest_object_date
FROM base CROSS JOIN params
