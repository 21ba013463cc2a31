-- Company x plant x area left-join rows, area-less rows kept.
SELECT c.id AS company_id, c.name AS company_name, a.id AS area_id, a.name AS area_name
FROM companies c
LEFT JOIN plants p ON c.id = p.company_id
LEFT JOIN plant_areas a ON p.id = a.plant_id
