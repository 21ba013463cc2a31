-- Company x day: non-staff accounts created before the day, downloads up to and including it.
WITH p AS (
    SELECT max(CAST(created_at AS DATE)) AS run_date FROM company_logs
), days AS (
    SELECT CAST(unnest(generate_series(p.run_date - INTERVAL 364 DAY, p.run_date, INTERVAL 1 DAY)) AS DATE) AS day FROM p
), dl AS (
    SELECT DISTINCT id, company_id, CAST(created_at AS DATE) AS d
    FROM company_logs WHERE url = 'api/company/record_download_native_app' AND company_id IS NOT NULL
), grid AS (
    SELECT c.id AS company_id, c.name AS company_name, days.day,
           (SELECT count(*) FROM company_users u
             WHERE u.company_id = c.id AND u.email IS NOT NULL
               AND NOT contains(lower(u.email), '@staff.vendorhost.example')
               AND u.created_at < CAST(days.day AS TIMESTAMP)) AS accounts,
           (SELECT count(*) FROM dl WHERE dl.company_id = c.id AND dl.d <= days.day) AS downloads
    FROM companies c, days
)
SELECT company_id, company_name, day, accounts, downloads FROM grid WHERE accounts > 0
