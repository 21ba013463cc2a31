WITH p AS (SELECT max(CAST(created_at AS DATE)) AS as_of FROM company_logs
), latest AS (
  SELECT id, amount, customer.id AS customer_id FROM crm_deals
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(updatedAt AS TIMESTAMPTZ) DESC) = 1
), linked AS (
  SELECT DISTINCT c.id AS company_id, m.customer_id FROM companies c JOIN crm_id_map m ON m.company_name = c.name WHERE m.customer_id IS NOT NULL
), sold AS (
  SELECT l.company_id, d.id, d.amount,
         (SELECT max(TRY_CAST(left(a.startDatetime, 10) AS DATE)) FROM crm_actions a, p
          WHERE a.deal.id = d.id AND TRY_CAST(left(a.startDatetime, 10) AS DATE) <= p.as_of) AS day
  FROM linked l JOIN latest d USING (customer_id)
), active AS (
  SELECT l.company_id, count(DISTINCT l.company_user_id) AS n
  FROM company_logs l JOIN company_users u ON u.id = l.company_user_id AND u.company_id = l.company_id, p
  WHERE l.url = 'api/company/auth/me' AND CAST(l.created_at AS DATE) BETWEEN as_of - INTERVAL 1 MONTH AND as_of GROUP BY ALL
)
SELECT c.id AS company_id, c.name AS company_name,
       (SELECT count(*) FROM company_users u WHERE u.company_id = c.id) AS registered_users,
       coalesce((SELECT n FROM active a WHERE a.company_id = c.id), 0) AS month_users,
       (SELECT count(*) FROM linked l WHERE l.company_id = c.id) AS customers,
       (SELECT count(*) FROM sold s WHERE s.company_id = c.id) AS deals,
       CAST(coalesce((SELECT sum(amount) FROM sold s WHERE s.company_id = c.id), 0) AS BIGINT) AS deal_amount,
       (SELECT max(day) FROM sold s WHERE s.company_id = c.id) AS last_action
FROM companies c
