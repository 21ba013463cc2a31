-- Per area, kind and platform: registered, updated, deleted and located counts.
SELECT plant_area_id AS area_id, kind,
       CASE WHEN platform IS NULL THEN 'unknown' WHEN platform = 1 THEN 'web' WHEN platform = 2 THEN 'app'
            ELSE CAST(platform AS VARCHAR) END AS platform,
       count(*) AS registered,
       count(*) FILTER (WHERE created_at <> updated_at AND deleted_at IS NULL) AS updated,
       count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted,
       count(*) FILTER (WHERE kind = 'machine' AND position_x IS NOT NULL) AS located
FROM area_objects GROUP BY ALL
