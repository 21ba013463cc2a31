-- Metrics 1-18 for the lowest-id tenant and the last complete month, with rounded-up averages.
WITH p AS (
    SELECT CAST(date_trunc('month', max(created_at)) - INTERVAL 1 MONTH AS DATE) AS m,
           (SELECT min(id) FROM companies) AS t
    FROM company_logs
), cal AS (
    SELECT t, m, CAST(m - INTERVAL 1 MONTH AS DATE) AS pm, CAST(m + INTERVAL 1 MONTH AS DATE) AS e,
           datediff('day', m, CAST(m + INTERVAL 1 MONTH AS DATE)) AS days,
           datediff('day', CAST(m - INTERVAL 1 MONTH AS DATE), m) AS pdays
    FROM p
), lg AS (
    SELECT DISTINCT u.id AS user_id, CAST(l.created_at AS DATE) AS d
    FROM company_logs l
    JOIN company_users u ON lower(trim(u.email)) = lower(trim(
        CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT'
             THEN json_extract_string(l.request_parameters, '$.email') END))
    JOIN cal ON u.company_id = cal.t
    WHERE l.url = 'api/company/auth/login' AND NOT contains(lower(u.email), '@staff.vendorhost.example')
), lm AS (
    SELECT count(*) FILTER (WHERE d >= m AND d < e) AS ud,
           count(*) FILTER (WHERE d >= pm AND d < m) AS pud,
           count(DISTINCT CASE WHEN d >= m AND d < e THEN user_id END) AS mu,
           count(DISTINCT CASE WHEN d >= pm AND d < m THEN user_id END) AS pmu,
           count(DISTINCT CASE WHEN d >= m AND d < e
                 THEN CAST(user_id AS VARCHAR) || '_' || CAST(CAST(d - INTERVAL (dayofweek(d)) DAY AS DATE) AS VARCHAR) END) AS uw,
           count(DISTINCT CASE WHEN d >= pm AND d < m
                 THEN CAST(user_id AS VARCHAR) || '_' || CAST(CAST(d - INTERVAL (dayofweek(d)) DAY AS DATE) AS VARCHAR) END) AS puw
    FROM lg, cal
), uc AS (
    SELECT count(*) AS users_total,
           count(*) FILTER (WHERE created_at >= m AND created_at < e) AS users_new,
           count(*) FILTER (WHERE created_at < e) AS users_before_end
    FROM company_users, cal WHERE company_id = cal.t
), ob AS (
    SELECT o.kind, count(*) FILTER (WHERE o.created_at < e) AS total,
           count(*) FILTER (WHERE o.created_at >= m AND o.created_at < e) AS new
    FROM area_objects o JOIN plant_areas a ON a.id = o.plant_area_id JOIN plants pl ON pl.id = a.plant_id
    JOIN cal ON pl.company_id = cal.t
    GROUP BY o.kind
), v AS (
    SELECT uc.*, lm.*, cal.*,
           CAST(ceil(lm.ud / cal.days) AS BIGINT) AS dav, CAST(ceil(lm.pud / cal.pdays) AS BIGINT) AS pdav
    FROM uc, lm, cal
), metrics(o, metric) AS (
    VALUES (1, 'users_total'), (2, 'users_new'), (3, 'daily_avg'), (4, 'daily_mom_pct'), (5, 'weekly_avg'),
           (6, 'weekly_mom_pct'), (7, 'monthly_users'), (8, 'monthly_mom_pct'), (9, 'marker_total'), (10, 'marker_new'),
           (11, 'machine_total'), (12, 'machine_new'), (13, 'measurement_total'), (14, 'measurement_new'),
           (15, 'simulation_total'), (16, 'simulation_new'), (17, 'pipe_total'), (18, 'pipe_new')
)
SELECT CAST(o AS INTEGER) AS metric_order, metric, CAST(CASE o
    WHEN 1 THEN users_total WHEN 2 THEN users_new WHEN 3 THEN dav
    WHEN 4 THEN CASE WHEN pdav > 0 THEN (200 * dav + pdav) // (2 * pdav) END
    WHEN 5 THEN ceil(uw / 4)
    WHEN 6 THEN CASE WHEN puw > 0 THEN (200 * uw + puw) // (2 * puw) END
    WHEN 7 THEN mu
    WHEN 8 THEN CASE WHEN mu > 0 AND pmu > 0 THEN (200 * mu + pmu) // (2 * pmu) END
    ELSE coalesce((SELECT CASE WHEN o % 2 = 1 THEN ob.total ELSE ob.new END FROM ob
                   WHERE ob.kind = (['marker', 'machine', 'measurement', 'simulation', 'pipe'])[(o - 9) // 2 + 1]), 0)
    END AS DOUBLE) AS value
FROM v, metrics
