-- Newest created date of the log and of four object kinds, one row.
SELECT (SELECT max(CAST(created_at AS DATE)) FROM company_logs) AS latest_log_date,
       (SELECT max(CAST(created_at AS DATE)) FROM area_objects WHERE kind = 'marker') AS latest_marker_date,
       (SELECT max(CAST(created_at AS DATE)) FROM area_objects WHERE kind = 'machine') AS latest_machine_date,
       (SELECT max(CAST(created_at AS DATE)) FROM area_objects WHERE kind = 'measurement') AS latest_measurement_date,
       (SELECT max(CAST(created_at AS DATE)) FROM area_objects WHERE kind = 'simulation') AS latest_simulation_date
