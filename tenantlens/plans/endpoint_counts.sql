-- Daily counts per catalogued operation, grouped by resolved area or by company.
WITH req AS (
    SELECT DISTINCT l.id, e.scope, regexp_extract(l.url, '[^/]*$') AS operation, CAST(l.created_at AS DATE) AS day,
           CASE WHEN e.scope = 'area' THEN coalesce(l.plant_area_id,
                CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT'
                      AND regexp_matches(json_extract_string(l.request_parameters, '$.plant_area_id'), '^-?[0-9]+$')
                     THEN TRY_CAST(json_extract_string(l.request_parameters, '$.plant_area_id') AS BIGINT) END)
                ELSE l.company_id END AS group_id
    FROM company_logs l JOIN endpoints e ON e.url = l.url
    WHERE e.scope IN ('area', 'company')
)
SELECT scope, group_id, day, operation, count(*) AS count FROM req GROUP BY ALL
