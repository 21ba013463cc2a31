-- Per company, kind and month: objects created, last edited (updated, not deleted) and soft-deleted in it.
WITH o AS (
    SELECT p.company_id, x.* FROM area_objects x
    JOIN plant_areas a ON a.id = x.plant_area_id
    JOIN plants p ON p.id = a.plant_id
), ev AS (
    SELECT company_id, kind, CAST(date_trunc('month', created_at) AS DATE) AS month, 'created' AS event FROM o
    UNION ALL
    SELECT company_id, kind, CAST(date_trunc('month', updated_at) AS DATE), 'edited' FROM o
    WHERE created_at <> updated_at AND deleted_at IS NULL
    UNION ALL
    SELECT company_id, kind, CAST(date_trunc('month', deleted_at) AS DATE), 'deleted' FROM o
    WHERE deleted_at IS NOT NULL
)
SELECT company_id, kind, month,
       count(*) FILTER (WHERE event = 'created') AS created,
       count(*) FILTER (WHERE event = 'edited') AS edited,
       count(*) FILTER (WHERE event = 'deleted') AS deleted
FROM ev GROUP BY ALL
