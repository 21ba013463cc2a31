-- Objects per area, kind and Monday-start week of creation.
SELECT plant_area_id AS area_id, kind, CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS new
FROM area_objects GROUP BY ALL
