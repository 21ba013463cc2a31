-- Readable target description per distinct request id.
WITH l AS (
    SELECT DISTINCT id, plant_id, plant_area_id, request_parameters AS rp FROM company_logs
), x AS (
    SELECT l.*, CASE WHEN coalesce(CASE WHEN json_valid(rp) THEN json_type(rp) END, '') = 'OBJECT' AND regexp_matches(json_extract_string(rp, '$.plant_id'), '^-?[0-9]+$') THEN TRY_CAST(json_extract_string(rp, '$.plant_id') AS BIGINT) END AS pp, CASE WHEN coalesce(CASE WHEN json_valid(rp) THEN json_type(rp) END, '') = 'OBJECT' AND regexp_matches(json_extract_string(rp, '$.plant_area_id'), '^-?[0-9]+$') THEN TRY_CAST(json_extract_string(rp, '$.plant_area_id') AS BIGINT) END AS pa,
           coalesce(CASE WHEN coalesce(CASE WHEN json_valid(rp) THEN json_type(rp) END, '') = 'OBJECT' THEN list_contains(json_keys(rp), 'plant_id') END, false) AS hp, coalesce(CASE WHEN coalesce(CASE WHEN json_valid(rp) THEN json_type(rp) END, '') = 'OBJECT' THEN list_contains(json_keys(rp), 'plant_area_id') END, false) AS ha
    FROM l
)
SELECT x.id,
       CASE WHEN NOT hp AND NOT ha THEN x.rp
            WHEN hp AND NOT ha THEN 'プラント名: ' || coalesce(pl.name, '未取得')
            WHEN ha AND NOT hp THEN 'エリア名: ' || coalesce(a.name, '未取得') END AS description
FROM x
LEFT JOIN plants pl ON pl.id = x.plant_id AND x.pp = x.plant_id
LEFT JOIN plant_areas a ON a.id = x.plant_area_id AND x.pa = x.plant_area_id
