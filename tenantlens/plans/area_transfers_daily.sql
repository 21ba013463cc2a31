-- Area-scope import/export requests per resolved area, day and operation, in the year to the run date.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS run_date FROM company_logs
), req AS (
    SELECT DISTINCT l.id, regexp_extract(l.url, '[^/]*$') AS operation, CAST(l.created_at AS DATE) AS day,
           coalesce(l.plant_area_id,
                CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT'
                      AND regexp_matches(json_extract_string(l.request_parameters, '$.plant_area_id'), '^-?[0-9]+$')
                     THEN TRY_CAST(json_extract_string(l.request_parameters, '$.plant_area_id') AS BIGINT) END) AS area_id
    FROM company_logs l JOIN endpoints e ON e.url = l.url CROSS JOIN p
    WHERE e.scope = 'area'
      AND CAST(l.created_at AS DATE) BETWEEN CAST(p.run_date - INTERVAL 1 YEAR AS DATE) AND p.run_date
)
SELECT area_id, day, operation, count(*) AS count FROM req GROUP BY ALL
