-- Per area and creation day in the trailing year: counts by kind, state and platform.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), obj AS (
    SELECT o.*, u.id AS uid, u.email AS uemail,
           CASE WHEN o.platform IS NULL THEN 'unknown' WHEN o.platform = 1 THEN 'web' ELSE 'app' END AS pf
    FROM area_objects o CROSS JOIN p
    LEFT JOIN company_users u ON u.id = o.company_user_id
    WHERE CAST(o.created_at AS DATE) BETWEEN CAST(p.as_of - INTERVAL 1 YEAR AS DATE) AND p.as_of
      AND (o.platform IS NULL OR o.platform IN (1, 2))
), kept AS (
    SELECT * FROM obj
    WHERE CASE WHEN kind IN ('machine', 'pipe')
               THEN NOT coalesce(contains(lower(uemail), '@staff.vendorhost.example'), false)
               ELSE uid IS NOT NULL AND uemail IS NOT NULL AND NOT contains(lower(uemail), '@staff.vendorhost.example') END
), states AS (
    SELECT plant_area_id, created_at, kind, pf, 'registered' AS state FROM kept
    UNION ALL SELECT plant_area_id, created_at, kind, pf, 'updated' FROM kept
        WHERE created_at <> updated_at AND deleted_at IS NULL
    UNION ALL SELECT plant_area_id, created_at, kind, pf, 'deleted' FROM kept
        WHERE deleted_at IS NOT NULL AND kind <> 'machine'
    UNION ALL SELECT plant_area_id, created_at, kind, pf, 'located' FROM kept
        WHERE kind = 'machine' AND position_x IS NOT NULL
)
SELECT plant_area_id AS area_id, CAST(created_at AS DATE) AS day, kind, state, pf AS platform, count(*) AS count
FROM states GROUP BY ALL
