-- Company x 23 metrics for the last complete month before the newest log date.
WITH p AS (SELECT CAST(date_trunc('month', max(created_at)) - INTERVAL 1 MONTH AS DATE) AS m0 FROM company_logs), months AS (SELECT m0 AS m FROM p), mm AS (
    SELECT m, CAST(m - INTERVAL 1 MONTH AS DATE) AS pm, CAST(m + INTERVAL 1 MONTH AS DATE) AS e FROM months
), cal AS (
    SELECT m, pm, e, datediff('day', m, e) AS days, datediff('day', pm, m) AS pdays,
           (isodow(m) - 1 + datediff('day', m, e) + 6) // 7 AS rws,
           (isodow(pm) - 1 + datediff('day', pm, m) + 6) // 7 AS prws
    FROM mm
), lg AS (
    SELECT DISTINCT u.company_id, u.id AS user_id, CAST(l.created_at AS DATE) AS d
    FROM company_logs l
    JOIN company_users u ON lower(trim(u.email)) = lower(trim(CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT' THEN json_extract_string(l.request_parameters, '$.email') END))
    WHERE l.url = 'api/company/auth/login' AND NOT contains(lower(u.email), '@staff.vendorhost.example')
), lm AS (
    SELECT lg.company_id, cal.m,
           count(*) FILTER (WHERE d >= cal.m AND d < cal.e) AS ud,
           count(*) FILTER (WHERE d >= cal.pm AND d < cal.m) AS pud,
           count(DISTINCT CASE WHEN d >= cal.m AND d < cal.e THEN user_id END) AS mu,
           count(DISTINCT CASE WHEN d >= cal.pm AND d < cal.m THEN user_id END) AS pmu,
           count(DISTINCT CASE WHEN d >= cal.m AND d < cal.e
                 THEN CAST(user_id AS VARCHAR) || '_' || CAST(CAST(d - INTERVAL (dayofweek(d)) DAY AS DATE) AS VARCHAR) END) AS uw,
           count(DISTINCT CASE WHEN d >= cal.pm AND d < cal.m
                 THEN CAST(user_id AS VARCHAR) || '_' || CAST(CAST(d - INTERVAL (dayofweek(d)) DAY AS DATE) AS VARCHAR) END) AS puw
    FROM lg, cal GROUP BY ALL
), uc AS (
    SELECT u.company_id, cal.m,
           count(*) FILTER (WHERE u.created_at < cal.e) AS users_total,
           count(*) FILTER (WHERE u.created_at >= cal.m AND u.created_at < cal.e) AS users_new
    FROM company_users u, cal GROUP BY ALL
), obj AS (
    SELECT pl.company_id, o.kind, o.created_at AS ts
    FROM area_objects o
    JOIN plant_areas a ON a.id = o.plant_area_id
    JOIN plants pl ON pl.id = a.plant_id
    LEFT JOIN company_users cu ON cu.id = o.company_user_id
    WHERE NOT coalesce(contains(lower(cu.email), 'staff.vendorhost.example'), false)
), oc AS (
    SELECT company_id, kind, cal.m,
           count(*) FILTER (WHERE ts < cal.e) AS total,
           count(*) FILTER (WHERE ts >= cal.m AND ts < cal.e) AS new
    FROM obj, cal GROUP BY ALL
), ow AS (
    SELECT company_id, m,
           coalesce(sum(total) FILTER (WHERE kind = 'marker'), 0) AS marker_total, coalesce(sum(new) FILTER (WHERE kind = 'marker'), 0) AS marker_new,
           coalesce(sum(total) FILTER (WHERE kind = 'machine'), 0) AS machine_total, coalesce(sum(new) FILTER (WHERE kind = 'machine'), 0) AS machine_new,
           coalesce(sum(total) FILTER (WHERE kind = 'measurement'), 0) AS measurement_total, coalesce(sum(new) FILTER (WHERE kind = 'measurement'), 0) AS measurement_new,
           coalesce(sum(total) FILTER (WHERE kind = 'simulation'), 0) AS simulation_total, coalesce(sum(new) FILTER (WHERE kind = 'simulation'), 0) AS simulation_new,
           coalesce(sum(total) FILTER (WHERE kind = 'pipe'), 0) AS pipe_total, coalesce(sum(new) FILTER (WHERE kind = 'pipe'), 0) AS pipe_new
    FROM oc GROUP BY ALL
), wide AS (
    SELECT c.id AS company_id, c.name AS company_name, cal.*, uc.users_total, uc.users_new,
           coalesce(lm.ud, 0) AS ud, coalesce(lm.pud, 0) AS pud, coalesce(lm.mu, 0) AS mu, coalesce(lm.pmu, 0) AS pmu,
           coalesce(lm.uw, 0) AS uw, coalesce(lm.puw, 0) AS puw,
           coalesce(ow.marker_total, 0) AS marker_total, coalesce(ow.marker_new, 0) AS marker_new, coalesce(ow.machine_total, 0) AS machine_total, coalesce(ow.machine_new, 0) AS machine_new, coalesce(ow.measurement_total, 0) AS measurement_total, coalesce(ow.measurement_new, 0) AS measurement_new, coalesce(ow.simulation_total, 0) AS simulation_total, coalesce(ow.simulation_new, 0) AS simulation_new, coalesce(ow.pipe_total, 0) AS pipe_total, coalesce(ow.pipe_new, 0) AS pipe_new
    FROM companies c
    JOIN uc ON uc.company_id = c.id
    JOIN cal ON cal.m = uc.m
    LEFT JOIN lm ON lm.company_id = c.id AND lm.m = cal.m
    LEFT JOIN ow ON ow.company_id = c.id AND ow.m = cal.m
), metrics(o, metric) AS (
    VALUES (1, 'users_total'),
(2, 'users_new'),
(3, 'daily_avg'),
(4, 'daily_mom_pct'),
(5, 'weekly_avg'),
(6, 'weekly_mom_pct'),
(7, 'monthly_users'),
(8, 'monthly_mom_pct'),
(9, 'marker_total'),
(10, 'marker_new'),
(11, 'machine_total'),
(12, 'machine_new'),
(13, 'measurement_total'),
(14, 'measurement_new'),
(15, 'simulation_total'),
(16, 'simulation_new'),
(17, 'pipe_total'),
(18, 'pipe_new'),
(19, 'app_downloads'),
(20, 'total_area'),
(21, 'captured_area'),
(22, 'captured_share'),
(23, 'dwell_time')
), sc AS (
    SELECT company_id, company_name, m, users_total, CAST(o AS INTEGER) AS metric_order, metric,
           CAST(CASE o
        WHEN 1 THEN users_total WHEN 2 THEN users_new
        WHEN 3 THEN ud / days
        WHEN 4 THEN CASE WHEN ud > 0 AND pud > 0 THEN (200 * ud * pdays + pud * days) // (2 * pud * days) END
        WHEN 5 THEN uw / rws
        WHEN 6 THEN CASE WHEN uw > 0 AND puw > 0 THEN (200 * uw * prws + puw * rws) // (2 * puw * rws) END
        WHEN 7 THEN mu
        WHEN 8 THEN CASE WHEN mu > 0 AND pmu > 0 THEN (200 * mu + pmu) // (2 * pmu) END
        WHEN 9 THEN marker_total WHEN 10 THEN marker_new
        WHEN 11 THEN machine_total WHEN 12 THEN machine_new
        WHEN 13 THEN measurement_total WHEN 14 THEN measurement_new
        WHEN 15 THEN simulation_total WHEN 16 THEN simulation_new
        WHEN 17 THEN pipe_total WHEN 18 THEN pipe_new
        END AS DOUBLE) AS value
    FROM wide, metrics
)
SELECT company_id, company_name, metric_order, metric, value FROM sc WHERE users_total > 0
