-- Raw requests of the lowest-id tenant over the whole log with user names.
WITH p AS (
    SELECT (SELECT min(id) FROM companies) AS t, CAST(min(created_at) AS DATE) - 1 AS s,
           CAST(max(created_at) AS DATE) AS e
    FROM company_logs
), l AS (
    SELECT DISTINCT l.* FROM company_logs l, p
    WHERE l.company_id = p.t AND CAST(l.created_at AS DATE) BETWEEN p.s AND p.e
)
SELECT l.id, l.created_at AS time, l.company_user_id AS user_id, u.name AS user_name, l.platform, l.url,
       l.request_parameters
FROM l LEFT JOIN company_users u ON u.id = l.company_user_id
