-- ISO key, Sunday-start key and Monday of every log date.
WITH d AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM company_logs)
SELECT day,
       CAST(isoyear(day) * 100 + week(day) AS INTEGER) AS iso_key,
       CAST(year(day - INTERVAL (dayofweek(day)) DAY) * 100
            + (dayofyear(day - INTERVAL (dayofweek(day)) DAY) - 1) // 7 + 1 AS INTEGER) AS sunday_key,
       CAST(date_trunc('week', day) AS DATE) AS monday
FROM d
