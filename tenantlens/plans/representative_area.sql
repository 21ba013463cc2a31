-- Lowest-id plant of each company and the lowest-id area of that plant.
SELECT c.id AS company_id,
       (SELECT min(p.id) FROM plants p WHERE p.company_id = c.id) AS plant_id,
       (SELECT min(a.id) FROM plant_areas a
         WHERE a.plant_id = (SELECT min(p.id) FROM plants p WHERE p.company_id = c.id)) AS area_id
FROM companies c
