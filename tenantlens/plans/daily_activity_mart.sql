-- Area calendar with 48 lifecycle and 34 import/export columns, zero-filled.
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
), act AS (SELECT plant_area_id AS area_id, CAST(created_at AS DATE) AS day, kind, state, pf AS platform, count(*) AS count
FROM states GROUP BY ALL), hier AS (
    SELECT c.id AS company_id, c.name AS company_name, a.id AS area_id, a.name AS area_name
    FROM companies c LEFT JOIN plants pl ON c.id = pl.company_id LEFT JOIN plant_areas a ON pl.id = a.plant_id
), days AS (
    SELECT CAST(unnest(generate_series(p.as_of - INTERVAL 364 DAY, p.as_of, INTERVAL 1 DAY)) AS DATE) AS day FROM p
), ob AS (
    SELECT area_id, day,
           sum(count) FILTER (WHERE kind = 'marker' AND state = 'registered' AND platform = 'unknown') AS marker_registered_unknown,
           sum(count) FILTER (WHERE kind = 'marker' AND state = 'registered' AND platform = 'web') AS marker_registered_web,
           sum(count) FILTER (WHERE kind = 'marker' AND state = 'registered' AND platform = 'app') AS marker_registered_app,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'registered' AND platform = 'unknown') AS machine_registered_unknown,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'registered' AND platform = 'web') AS machine_registered_web,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'registered' AND platform = 'app') AS machine_registered_app,
           sum(count) FILTER (WHERE kind = 'measurement' AND state = 'registered' AND platform = 'unknown') AS measurement_registered_unknown,
           sum(count) FILTER (WHERE kind = 'measurement' AND state = 'registered' AND platform = 'web') AS measurement_registered_web,
           sum(count) FILTER (WHERE kind = 'measurement' AND state = 'registered' AND platform = 'app') AS measurement_registered_app,
           sum(count) FILTER (WHERE kind = 'simulation' AND state = 'registered' AND platform = 'unknown') AS simulation_registered_unknown,
           sum(count) FILTER (WHERE kind = 'simulation' AND state = 'registered' AND platform = 'web') AS simulation_registered_web,
           sum(count) FILTER (WHERE kind = 'simulation' AND state = 'registered' AND platform = 'app') AS simulation_registered_app,
           sum(count) FILTER (WHERE kind = 'pipe' AND state = 'registered' AND platform = 'unknown') AS pipe_registered_unknown,
           sum(count) FILTER (WHERE kind = 'pipe' AND state = 'registered' AND platform = 'web') AS pipe_registered_web,
           sum(count) FILTER (WHERE kind = 'pipe' AND state = 'registered' AND platform = 'app') AS pipe_registered_app,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'located' AND platform = 'unknown') AS machine_located_unknown,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'located' AND platform = 'web') AS machine_located_web,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'located' AND platform = 'app') AS machine_located_app,
           sum(count) FILTER (WHERE kind = 'marker' AND state = 'updated' AND platform = 'unknown') AS marker_updated_unknown,
           sum(count) FILTER (WHERE kind = 'marker' AND state = 'updated' AND platform = 'web') AS marker_updated_web,
           sum(count) FILTER (WHERE kind = 'marker' AND state = 'updated' AND platform = 'app') AS marker_updated_app,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'updated' AND platform = 'unknown') AS machine_updated_unknown,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'updated' AND platform = 'web') AS machine_updated_web,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'updated' AND platform = 'app') AS machine_updated_app,
           sum(count) FILTER (WHERE kind = 'measurement' AND state = 'updated' AND platform = 'unknown') AS measurement_updated_unknown,
           sum(count) FILTER (WHERE kind = 'measurement' AND state = 'updated' AND platform = 'web') AS measurement_updated_web,
           sum(count) FILTER (WHERE kind = 'measurement' AND state = 'updated' AND platform = 'app') AS measurement_updated_app,
           sum(count) FILTER (WHERE kind = 'simulation' AND state = 'updated' AND platform = 'unknown') AS simulation_updated_unknown,
           sum(count) FILTER (WHERE kind = 'simulation' AND state = 'updated' AND platform = 'web') AS simulation_updated_web,
           sum(count) FILTER (WHERE kind = 'simulation' AND state = 'updated' AND platform = 'app') AS simulation_updated_app,
           sum(count) FILTER (WHERE kind = 'pipe' AND state = 'updated' AND platform = 'unknown') AS pipe_updated_unknown,
           sum(count) FILTER (WHERE kind = 'pipe' AND state = 'updated' AND platform = 'web') AS pipe_updated_web,
           sum(count) FILTER (WHERE kind = 'pipe' AND state = 'updated' AND platform = 'app') AS pipe_updated_app,
           sum(count) FILTER (WHERE kind = 'marker' AND state = 'deleted' AND platform = 'unknown') AS marker_deleted_unknown,
           sum(count) FILTER (WHERE kind = 'marker' AND state = 'deleted' AND platform = 'web') AS marker_deleted_web,
           sum(count) FILTER (WHERE kind = 'marker' AND state = 'deleted' AND platform = 'app') AS marker_deleted_app,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'deleted' AND platform = 'unknown') AS machine_deleted_unknown,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'deleted' AND platform = 'web') AS machine_deleted_web,
           sum(count) FILTER (WHERE kind = 'machine' AND state = 'deleted' AND platform = 'app') AS machine_deleted_app,
           sum(count) FILTER (WHERE kind = 'measurement' AND state = 'deleted' AND platform = 'unknown') AS measurement_deleted_unknown,
           sum(count) FILTER (WHERE kind = 'measurement' AND state = 'deleted' AND platform = 'web') AS measurement_deleted_web,
           sum(count) FILTER (WHERE kind = 'measurement' AND state = 'deleted' AND platform = 'app') AS measurement_deleted_app,
           sum(count) FILTER (WHERE kind = 'simulation' AND state = 'deleted' AND platform = 'unknown') AS simulation_deleted_unknown,
           sum(count) FILTER (WHERE kind = 'simulation' AND state = 'deleted' AND platform = 'web') AS simulation_deleted_web,
           sum(count) FILTER (WHERE kind = 'simulation' AND state = 'deleted' AND platform = 'app') AS simulation_deleted_app,
           sum(count) FILTER (WHERE kind = 'pipe' AND state = 'deleted' AND platform = 'unknown') AS pipe_deleted_unknown,
           sum(count) FILTER (WHERE kind = 'pipe' AND state = 'deleted' AND platform = 'web') AS pipe_deleted_web,
           sum(count) FILTER (WHERE kind = 'pipe' AND state = 'deleted' AND platform = 'app') AS pipe_deleted_app
    FROM act GROUP BY ALL
), req AS (
    SELECT DISTINCT l.id, e.scope, l.company_id, regexp_extract(l.url, '[^/]*$') AS operation, CAST(l.created_at AS DATE) AS day,
           coalesce(l.plant_area_id,
                CASE WHEN coalesce(CASE WHEN json_valid(l.request_parameters) THEN json_type(l.request_parameters) END, '') = 'OBJECT'
                      AND regexp_matches(json_extract_string(l.request_parameters, '$.plant_area_id'), '^-?[0-9]+$')
                     THEN TRY_CAST(json_extract_string(l.request_parameters, '$.plant_area_id') AS BIGINT) END) AS col_area
    FROM company_logs l JOIN endpoints e ON e.url = l.url CROSS JOIN p
    WHERE e.scope IN ('area', 'company')
      AND CAST(l.created_at AS DATE) BETWEEN CAST(p.as_of - INTERVAL 1 YEAR AS DATE) AND p.as_of
), rep AS (
    SELECT c.id AS company_id,
           (SELECT min(a.id) FROM plant_areas a
             WHERE a.plant_id = (SELECT min(pl.id) FROM plants pl WHERE pl.company_id = c.id)) AS area_id
    FROM companies c
), tr_rows AS (
    SELECT CASE WHEN r.scope = 'area' THEN r.col_area ELSE rep.area_id END AS area_id, r.day, r.operation, count(*) AS count
    FROM req r LEFT JOIN rep ON rep.company_id = r.company_id AND r.scope = 'company'
    GROUP BY ALL
), tr AS (
    SELECT area_id, day,
           sum(count) FILTER (WHERE operation = 'export_asset_data') AS export_asset_data,
           sum(count) FILTER (WHERE operation = 'export_asset_document_xlsx') AS export_asset_document_xlsx,
           sum(count) FILTER (WHERE operation = 'export_asset_work_xlsx') AS export_asset_work_xlsx,
           sum(count) FILTER (WHERE operation = 'export_marker') AS export_marker,
           sum(count) FILTER (WHERE operation = 'export_measure_length') AS export_measure_length,
           sum(count) FILTER (WHERE operation = 'export_object') AS export_object,
           sum(count) FILTER (WHERE operation = 'export_pipe_group_document_xlsx') AS export_pipe_group_document_xlsx,
           sum(count) FILTER (WHERE operation = 'export_pipe_group_work_xlsx') AS export_pipe_group_work_xlsx,
           sum(count) FILTER (WHERE operation = 'export_pipe_group_xlsx') AS export_pipe_group_xlsx,
           sum(count) FILTER (WHERE operation = 'export_tag') AS export_tag,
           sum(count) FILTER (WHERE operation = 'import_asset_data') AS import_asset_data,
           sum(count) FILTER (WHERE operation = 'import_asset_document_xlsx') AS import_asset_document_xlsx,
           sum(count) FILTER (WHERE operation = 'import_asset_work_xlsx') AS import_asset_work_xlsx,
           sum(count) FILTER (WHERE operation = 'import_marker') AS import_marker,
           sum(count) FILTER (WHERE operation = 'import_measure_length') AS import_measure_length,
           sum(count) FILTER (WHERE operation = 'import_object') AS import_object,
           sum(count) FILTER (WHERE operation = 'import_pipe_group_document_xlsx') AS import_pipe_group_document_xlsx,
           sum(count) FILTER (WHERE operation = 'import_pipe_group_work_xlsx') AS import_pipe_group_work_xlsx,
           sum(count) FILTER (WHERE operation = 'import_pipe_group_xlsx') AS import_pipe_group_xlsx,
           sum(count) FILTER (WHERE operation = 'import_tag') AS import_tag,
           sum(count) FILTER (WHERE operation = 'export_asset_category') AS export_asset_category,
           sum(count) FILTER (WHERE operation = 'export_asset_document_main_category_xlsx') AS export_asset_document_main_category_xlsx,
           sum(count) FILTER (WHERE operation = 'export_asset_document_sub_category_xlsx') AS export_asset_document_sub_category_xlsx,
           sum(count) FILTER (WHERE operation = 'export_asset_regulation') AS export_asset_regulation,
           sum(count) FILTER (WHERE operation = 'export_asset_work_large_category_xlsx') AS export_asset_work_large_category_xlsx,
           sum(count) FILTER (WHERE operation = 'export_asset_work_middle_category_xlsx') AS export_asset_work_middle_category_xlsx,
           sum(count) FILTER (WHERE operation = 'export_asset_work_small_category_xlsx') AS export_asset_work_small_category_xlsx,
           sum(count) FILTER (WHERE operation = 'import_asset_category') AS import_asset_category,
           sum(count) FILTER (WHERE operation = 'import_asset_document_main_category_xlsx') AS import_asset_document_main_category_xlsx,
           sum(count) FILTER (WHERE operation = 'import_asset_document_sub_category_xlsx') AS import_asset_document_sub_category_xlsx,
           sum(count) FILTER (WHERE operation = 'import_asset_regulation') AS import_asset_regulation,
           sum(count) FILTER (WHERE operation = 'import_asset_work_large_category_xlsx') AS import_asset_work_large_category_xlsx,
           sum(count) FILTER (WHERE operation = 'import_asset_work_middle_category_xlsx') AS import_asset_work_middle_category_xlsx,
           sum(count) FILTER (WHERE operation = 'import_asset_work_small_category_xlsx') AS import_asset_work_small_category_xlsx
    FROM tr_rows WHERE area_id IS NOT NULL GROUP BY ALL
)
SELECT h.company_id, h.company_name, h.area_id, h.area_name, days.day,
       CAST(coalesce(marker_registered_unknown, 0) AS BIGINT) AS marker_registered_unknown,
       CAST(coalesce(marker_registered_web, 0) AS BIGINT) AS marker_registered_web,
       CAST(coalesce(marker_registered_app, 0) AS BIGINT) AS marker_registered_app,
       CAST(coalesce(machine_registered_unknown, 0) AS BIGINT) AS machine_registered_unknown,
       CAST(coalesce(machine_registered_web, 0) AS BIGINT) AS machine_registered_web,
       CAST(coalesce(machine_registered_app, 0) AS BIGINT) AS machine_registered_app,
       CAST(coalesce(measurement_registered_unknown, 0) AS BIGINT) AS measurement_registered_unknown,
       CAST(coalesce(measurement_registered_web, 0) AS BIGINT) AS measurement_registered_web,
       CAST(coalesce(measurement_registered_app, 0) AS BIGINT) AS measurement_registered_app,
       CAST(coalesce(simulation_registered_unknown, 0) AS BIGINT) AS simulation_registered_unknown,
       CAST(coalesce(simulation_registered_web, 0) AS BIGINT) AS simulation_registered_web,
       CAST(coalesce(simulation_registered_app, 0) AS BIGINT) AS simulation_registered_app,
       CAST(coalesce(pipe_registered_unknown, 0) AS BIGINT) AS pipe_registered_unknown,
       CAST(coalesce(pipe_registered_web, 0) AS BIGINT) AS pipe_registered_web,
       CAST(coalesce(pipe_registered_app, 0) AS BIGINT) AS pipe_registered_app,
       CAST(coalesce(machine_located_unknown, 0) AS BIGINT) AS machine_located_unknown,
       CAST(coalesce(machine_located_web, 0) AS BIGINT) AS machine_located_web,
       CAST(coalesce(machine_located_app, 0) AS BIGINT) AS machine_located_app,
       CAST(coalesce(marker_updated_unknown, 0) AS BIGINT) AS marker_updated_unknown,
       CAST(coalesce(marker_updated_web, 0) AS BIGINT) AS marker_updated_web,
       CAST(coalesce(marker_updated_app, 0) AS BIGINT) AS marker_updated_app,
       CAST(coalesce(machine_updated_unknown, 0) AS BIGINT) AS machine_updated_unknown,
       CAST(coalesce(machine_updated_web, 0) AS BIGINT) AS machine_updated_web,
       CAST(coalesce(machine_updated_app, 0) AS BIGINT) AS machine_updated_app,
       CAST(coalesce(measurement_updated_unknown, 0) AS BIGINT) AS measurement_updated_unknown,
       CAST(coalesce(measurement_updated_web, 0) AS BIGINT) AS measurement_updated_web,
       CAST(coalesce(measurement_updated_app, 0) AS BIGINT) AS measurement_updated_app,
       CAST(coalesce(simulation_updated_unknown, 0) AS BIGINT) AS simulation_updated_unknown,
       CAST(coalesce(simulation_updated_web, 0) AS BIGINT) AS simulation_updated_web,
       CAST(coalesce(simulation_updated_app, 0) AS BIGINT) AS simulation_updated_app,
       CAST(coalesce(pipe_updated_unknown, 0) AS BIGINT) AS pipe_updated_unknown,
       CAST(coalesce(pipe_updated_web, 0) AS BIGINT) AS pipe_updated_web,
       CAST(coalesce(pipe_updated_app, 0) AS BIGINT) AS pipe_updated_app,
       CAST(coalesce(marker_deleted_unknown, 0) AS BIGINT) AS marker_deleted_unknown,
       CAST(coalesce(marker_deleted_web, 0) AS BIGINT) AS marker_deleted_web,
       CAST(coalesce(marker_deleted_app, 0) AS BIGINT) AS marker_deleted_app,
       CAST(coalesce(machine_deleted_unknown, 0) AS BIGINT) AS machine_deleted_unknown,
       CAST(coalesce(machine_deleted_web, 0) AS BIGINT) AS machine_deleted_web,
       CAST(coalesce(machine_deleted_app, 0) AS BIGINT) AS machine_deleted_app,
       CAST(coalesce(measurement_deleted_unknown, 0) AS BIGINT) AS measurement_deleted_unknown,
       CAST(coalesce(measurement_deleted_web, 0) AS BIGINT) AS measurement_deleted_web,
       CAST(coalesce(measurement_deleted_app, 0) AS BIGINT) AS measurement_deleted_app,
       CAST(coalesce(simulation_deleted_unknown, 0) AS BIGINT) AS simulation_deleted_unknown,
       CAST(coalesce(simulation_deleted_web, 0) AS BIGINT) AS simulation_deleted_web,
       CAST(coalesce(simulation_deleted_app, 0) AS BIGINT) AS simulation_deleted_app,
       CAST(coalesce(pipe_deleted_unknown, 0) AS BIGINT) AS pipe_deleted_unknown,
       CAST(coalesce(pipe_deleted_web, 0) AS BIGINT) AS pipe_deleted_web,
       CAST(coalesce(pipe_deleted_app, 0) AS BIGINT) AS pipe_deleted_app,
       CAST(coalesce(export_asset_data, 0) AS BIGINT) AS export_asset_data,
       CAST(coalesce(export_asset_document_xlsx, 0) AS BIGINT) AS export_asset_document_xlsx,
       CAST(coalesce(export_asset_work_xlsx, 0) AS BIGINT) AS export_asset_work_xlsx,
       CAST(coalesce(export_marker, 0) AS BIGINT) AS export_marker,
       CAST(coalesce(export_measure_length, 0) AS BIGINT) AS export_measure_length,
       CAST(coalesce(export_object, 0) AS BIGINT) AS export_object,
       CAST(coalesce(export_pipe_group_document_xlsx, 0) AS BIGINT) AS export_pipe_group_document_xlsx,
       CAST(coalesce(export_pipe_group_work_xlsx, 0) AS BIGINT) AS export_pipe_group_work_xlsx,
       CAST(coalesce(export_pipe_group_xlsx, 0) AS BIGINT) AS export_pipe_group_xlsx,
       CAST(coalesce(export_tag, 0) AS BIGINT) AS export_tag,
       CAST(coalesce(import_asset_data, 0) AS BIGINT) AS import_asset_data,
       CAST(coalesce(import_asset_document_xlsx, 0) AS BIGINT) AS import_asset_document_xlsx,
       CAST(coalesce(import_asset_work_xlsx, 0) AS BIGINT) AS import_asset_work_xlsx,
       CAST(coalesce(import_marker, 0) AS BIGINT) AS import_marker,
       CAST(coalesce(import_measure_length, 0) AS BIGINT) AS import_measure_length,
       CAST(coalesce(import_object, 0) AS BIGINT) AS import_object,
       CAST(coalesce(import_pipe_group_document_xlsx, 0) AS BIGINT) AS import_pipe_group_document_xlsx,
       CAST(coalesce(import_pipe_group_work_xlsx, 0) AS BIGINT) AS import_pipe_group_work_xlsx,
       CAST(coalesce(import_pipe_group_xlsx, 0) AS BIGINT) AS import_pipe_group_xlsx,
       CAST(coalesce(import_tag, 0) AS BIGINT) AS import_tag,
       CAST(coalesce(export_asset_category, 0) AS BIGINT) AS export_asset_category,
       CAST(coalesce(export_asset_document_main_category_xlsx, 0) AS BIGINT) AS export_asset_document_main_category_xlsx,
       CAST(coalesce(export_asset_document_sub_category_xlsx, 0) AS BIGINT) AS export_asset_document_sub_category_xlsx,
       CAST(coalesce(export_asset_regulation, 0) AS BIGINT) AS export_asset_regulation,
       CAST(coalesce(export_asset_work_large_category_xlsx, 0) AS BIGINT) AS export_asset_work_large_category_xlsx,
       CAST(coalesce(export_asset_work_middle_category_xlsx, 0) AS BIGINT) AS export_asset_work_middle_category_xlsx,
       CAST(coalesce(export_asset_work_small_category_xlsx, 0) AS BIGINT) AS export_asset_work_small_category_xlsx,
       CAST(coalesce(import_asset_category, 0) AS BIGINT) AS import_asset_category,
       CAST(coalesce(import_asset_document_main_category_xlsx, 0) AS BIGINT) AS import_asset_document_main_category_xlsx,
       CAST(coalesce(import_asset_document_sub_category_xlsx, 0) AS BIGINT) AS import_asset_document_sub_category_xlsx,
       CAST(coalesce(import_asset_regulation, 0) AS BIGINT) AS import_asset_regulation,
       CAST(coalesce(import_asset_work_large_category_xlsx, 0) AS BIGINT) AS import_asset_work_large_category_xlsx,
       CAST(coalesce(import_asset_work_middle_category_xlsx, 0) AS BIGINT) AS import_asset_work_middle_category_xlsx,
       CAST(coalesce(import_asset_work_small_category_xlsx, 0) AS BIGINT) AS import_asset_work_small_category_xlsx
FROM hier h CROSS JOIN days
LEFT JOIN ob ON ob.area_id = h.area_id AND ob.day = days.day
LEFT JOIN tr ON tr.area_id = h.area_id AND tr.day = days.day
