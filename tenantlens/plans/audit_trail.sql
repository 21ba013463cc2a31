-- Audit trail of the lowest-id tenant over the whole log, clock nine hours back.
WITH p AS (
    SELECT (SELECT min(id) FROM companies) AS t, CAST(min(created_at) AS DATE) - 1 AS s,
           CAST(max(created_at) AS DATE) AS e
    FROM company_logs
), lg AS (
    SELECT l.*, (l.created_at - INTERVAL 9 HOUR) AS time,
           CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT' THEN json_extract_string(l.request_parameters, '$.email') END AS em
    FROM company_logs l
), r AS (
    SELECT lg.*, lg.company_id AS cid FROM lg, p WHERE lg.company_id = p.t
    UNION ALL
    SELECT lg.*, u.company_id AS cid
    FROM lg JOIN company_users u ON lower(trim(u.email)) = lower(trim(lg.em)), p
    WHERE lg.url = 'api/company/auth/login' AND u.company_id = p.t
), r2 AS (
    SELECT r.*, CASE WHEN coalesce(CASE WHEN json_valid(r.request_parameters) THEN json_type(r.request_parameters) END, '') = 'OBJECT' AND regexp_matches(json_extract_string(r.request_parameters, '$.plant_id'), '^-?[0-9]+$') THEN TRY_CAST(json_extract_string(r.request_parameters, '$.plant_id') AS BIGINT) END AS pp, CASE WHEN coalesce(CASE WHEN json_valid(r.request_parameters) THEN json_type(r.request_parameters) END, '') = 'OBJECT' AND regexp_matches(json_extract_string(r.request_parameters, '$.plant_area_id'), '^-?[0-9]+$') THEN TRY_CAST(json_extract_string(r.request_parameters, '$.plant_area_id') AS BIGINT) END AS pa,
           coalesce(CASE WHEN coalesce(CASE WHEN json_valid(r.request_parameters) THEN json_type(r.request_parameters) END, '') = 'OBJECT' THEN list_contains(json_keys(r.request_parameters), 'plant_id') END, false) AS hp, coalesce(CASE WHEN coalesce(CASE WHEN json_valid(r.request_parameters) THEN json_type(r.request_parameters) END, '') = 'OBJECT' THEN list_contains(json_keys(r.request_parameters), 'plant_area_id') END, false) AS ha
    FROM r, p WHERE CAST(r.time AS DATE) BETWEEN p.s AND p.e
)
SELECT DISTINCT r2.cid AS company_id, c.name AS company_name, r2.plant_id, pl.name AS plant_name,
       r2.plant_area_id AS area_id, a.name AS area_name, r2.company_user_id AS user_id, cu.name AS user_name,
       CASE r2.platform WHEN 1 THEN 'web' WHEN 2 THEN 'app' END AS platform,
       e.operation_details AS operation,
       CASE WHEN NOT hp AND NOT ha THEN r2.request_parameters
            WHEN hp AND NOT ha THEN 'プラント名: ' || coalesce(pl.name, '未取得')
            WHEN ha AND NOT hp THEN 'エリア名: ' || coalesce(a.name, '未取得') END AS request,
       r2.time
FROM r2
JOIN company_users cu ON cu.id = r2.company_user_id AND NOT contains(cu.name, '[STAFF]')
LEFT JOIN companies c ON c.id = r2.cid
LEFT JOIN plants pl ON pl.id = r2.plant_id AND r2.pp = r2.plant_id
LEFT JOIN plant_areas a ON a.id = r2.plant_area_id AND r2.pa = r2.plant_area_id
LEFT JOIN endpoints e ON e.url = r2.url
