-- Requests whose company, user, plant and area belong to at least two companies.
WITH l AS (
    SELECT DISTINCT *, CASE WHEN coalesce(CASE WHEN json_valid(request_parameters) THEN json_type(request_parameters) END, '') = 'OBJECT'
                            THEN request_parameters END AS j
    FROM company_logs
), ids AS (
    SELECT l.id, created_at, url, company_id, company_user_id,
           coalesce(plant_id, CASE WHEN regexp_full_match(json_extract_string(j, '$.plant_id'), '-?[0-9]+')
                                   THEN TRY_CAST(json_extract_string(j, '$.plant_id') AS BIGINT) END) AS plant,
           coalesce(plant_area_id, CASE WHEN regexp_full_match(json_extract_string(j, '$.plant_area_id'), '-?[0-9]+')
                                        THEN TRY_CAST(json_extract_string(j, '$.plant_area_id') AS BIGINT) END) AS area
    FROM l
), o AS (
    SELECT i.id AS log_id, i.created_at, i.url, i.company_id,
           (SELECT company_id FROM company_users x WHERE x.id = i.company_user_id) AS user_company_id,
           (SELECT company_id FROM plants x WHERE x.id = i.plant) AS plant_company_id,
           (SELECT p.company_id FROM plant_areas a JOIN plants p ON p.id = a.plant_id WHERE a.id = i.area) AS area_company_id
    FROM ids i
)
SELECT * FROM o
WHERE least(company_id, user_company_id, plant_company_id, area_company_id)
   <> greatest(company_id, user_company_id, plant_company_id, area_company_id)
