-- Company x kind x month over the twelve months ending at the last complete month.
WITH p AS (
    SELECT CAST(date_trunc('month', max(created_at)) - INTERVAL 1 MONTH AS DATE) AS last_m FROM company_logs
), months AS (
    SELECT CAST(unnest(generate_series(last_m - INTERVAL 11 MONTH, last_m, INTERVAL 1 MONTH)) AS DATE) AS month FROM p
), obj AS (
    SELECT pl.company_id, o.kind, o.created_at
    FROM area_objects o JOIN plant_areas a ON a.id = o.plant_area_id JOIN plants pl ON pl.id = a.plant_id
), keys AS (
    SELECT DISTINCT company_id, kind FROM obj, p WHERE created_at < p.last_m + INTERVAL 1 MONTH
)
SELECT k.company_id, k.kind, months.month,
       (SELECT count(*) FROM obj WHERE obj.company_id = k.company_id AND obj.kind = k.kind
          AND obj.created_at < months.month + INTERVAL 1 MONTH) AS total,
       (SELECT count(*) FROM obj WHERE obj.company_id = k.company_id AND obj.kind = k.kind
          AND obj.created_at >= months.month AND obj.created_at < months.month + INTERVAL 1 MONTH) AS new
FROM keys k CROSS JOIN months
