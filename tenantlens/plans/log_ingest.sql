-- Distinct requests with parsed payload fields and the log date.
WITH l AS (SELECT DISTINCT * FROM company_logs)
SELECT id, company_id, company_user_id, plant_id, plant_area_id, platform, url, request_parameters, created_at,
       CASE WHEN coalesce(CASE WHEN json_valid(request_parameters) THEN json_type(request_parameters) END, '') = 'OBJECT'
            THEN json_extract_string(request_parameters, '$.email') END AS payload_email,
       CASE WHEN coalesce(CASE WHEN json_valid(request_parameters) THEN json_type(request_parameters) END, '') = 'OBJECT'
             AND regexp_matches(json_extract_string(request_parameters, '$.plant_id'), '^-?[0-9]+$')
            THEN TRY_CAST(json_extract_string(request_parameters, '$.plant_id') AS BIGINT) END AS payload_plant_id,
       CASE WHEN coalesce(CASE WHEN json_valid(request_parameters) THEN json_type(request_parameters) END, '') = 'OBJECT'
             AND regexp_matches(json_extract_string(request_parameters, '$.plant_area_id'), '^-?[0-9]+$')
            THEN TRY_CAST(json_extract_string(request_parameters, '$.plant_area_id') AS BIGINT) END AS payload_plant_area_id,
       CAST(created_at AS DATE) AS log_date
FROM l
