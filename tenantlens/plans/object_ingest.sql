-- Object rows with lifecycle flags and creation date.
SELECT id, kind, plant_area_id, company_user_id, name, platform, created_at, updated_at, deleted_at, position_x, data,
       coalesce(created_at <> updated_at AND deleted_at IS NULL, false) AS is_updated,
       deleted_at IS NOT NULL AS is_deleted,
       coalesce(kind = 'machine' AND position_x IS NOT NULL, false) AS is_located,
       CAST(created_at AS DATE) AS created_date
FROM area_objects
