WITH people AS (
  SELECT id, company_id, email, created_at AS t1 FROM company_users
  WHERE company_id IS NOT NULL AND coalesce(position('@staff.vendorhost.example' IN lower(email)), 0) = 0
), logins AS (
  SELECT created_at, CASE WHEN json_valid(request_parameters) AND json_type(request_parameters) = 'OBJECT'
                          THEN lower(trim(json_extract_string(request_parameters, '$.email'))) END AS address
  FROM company_logs WHERE url = 'api/company/auth/login'
), two AS (
  SELECT p.*, (SELECT min(l.created_at) FROM logins l WHERE l.address = lower(trim(p.email)) AND l.created_at >= p.t1) AS t2 FROM people p
), three AS (
  SELECT p.*, (SELECT min(o.created_at) FROM area_objects o WHERE o.company_user_id = p.id AND o.created_at >= p.t2) AS t3 FROM two p
), four AS (
  SELECT p.*, (SELECT min(l.created_at) FROM company_logs l WHERE l.company_user_id = p.id AND l.created_at >= p.t3
                 AND l.url IN (SELECT url FROM endpoints WHERE scope IS NOT NULL)) AS t4 FROM three p
), steps AS (
  SELECT company_id, 1 AS step, 'registered' AS step_name, t1, t1 AS t FROM four UNION ALL
  SELECT company_id, 2, 'login', t1, t2 FROM four UNION ALL
  SELECT company_id, 3, 'object', t1, t3 FROM four UNION ALL
  SELECT company_id, 4, 'transfer', t1, t4 FROM four
)
SELECT company_id, step, step_name, count(t) AS users, median(date_diff('microsecond', t1, t) / 86400000000.0) AS median_days
FROM steps GROUP BY ALL
