-- Objects joined to the registered and recovered area set, with lifecycle and creator.
WITH hier AS (
    SELECT c.id AS company_id, c.name AS company_name, a.id AS area_id, a.name AS area_name
    FROM companies c LEFT JOIN plants p ON c.id = p.company_id LEFT JOIN plant_areas a ON p.id = a.plant_id
), area_set AS (
    SELECT company_id, company_name, area_id, area_name FROM hier WHERE area_id IS NOT NULL
    UNION
    SELECT DISTINCT h.company_id, h.company_name, o.plant_area_id, ''
    FROM hier h JOIN company_users u ON u.company_id = h.company_id
    JOIN area_objects o ON o.company_user_id = u.id AND o.kind = 'marker'
    WHERE h.area_id IS NULL AND o.plant_area_id IS NOT NULL
), obj AS (
    SELECT o.*, CASE WHEN o.platform IS NULL THEN 'unknown' WHEN o.platform = 1 THEN 'web'
                     WHEN o.platform = 2 THEN 'app' ELSE CAST(o.platform AS VARCHAR) END AS pf
    FROM area_objects o
)
SELECT s.company_id, s.company_name, s.area_id, s.area_name, o.id AS object_id, o.kind AS category,
       CASE WHEN o.kind = 'pipe' THEN '' ELSE replace(replace(o.name, chr(13), ' '), chr(10), ' ') END AS name,
       CAST(o.created_at AS DATE) AS registered_date, o.pf AS registered_from,
       CASE WHEN o.created_at <> o.updated_at AND o.deleted_at IS NULL THEN CAST(o.updated_at AS DATE) END AS updated_date,
       o.pf AS updated_from,
       CAST(o.deleted_at AS DATE) AS deleted_date,
       CASE WHEN o.kind <> 'machine' THEN o.pf END AS deleted_from,
       u.id AS user_id, u.name AS user_name
FROM obj o
JOIN area_set s ON s.area_id = o.plant_area_id
LEFT JOIN company_users u ON u.id = o.company_user_id
