-- Marker areas of users of companies whose plant row has no area.
WITH hier AS (
    SELECT c.id AS company_id, p.id AS plant_id, p.name AS plant_name, a.id AS area_id
    FROM companies c
    LEFT JOIN plants p ON c.id = p.company_id
    LEFT JOIN plant_areas a ON p.id = a.plant_id
)
SELECT DISTINCT h.company_id, h.plant_id, o.plant_area_id AS area_id,
       h.plant_name || CAST(o.plant_area_id AS VARCHAR) AS area_name
FROM hier h
JOIN company_users u ON u.company_id = h.company_id
JOIN area_objects o ON o.company_user_id = u.id AND o.kind = 'marker'
WHERE h.area_id IS NULL AND o.plant_area_id IS NOT NULL
