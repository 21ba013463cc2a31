WITH whole AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.totalCount') AS BIGINT) END AS total
  FROM crm_pages WHERE status = 200
), newest AS (
  SELECT * FROM whole WHERE total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fetch_id, resource, page ORDER BY fetched_at DESC, id DESC) = 1
), records AS (
  SELECT fetch_id, resource, unnest(CASE resource WHEN 'customers' THEN json_extract(body, '$.customers[*].id')
                                           WHEN 'deals' THEN json_extract(body, '$.deals[*].id')
                                           ELSE json_extract(body, '$.actions[*].id') END) AS record_id FROM newest
), counted AS (
  SELECT fetch_id, resource, count(*) AS records, count(DISTINCT CAST(record_id AS BIGINT)) AS distinct_ids FROM records GROUP BY ALL
), pages AS (
  SELECT fetch_id, resource, max(total) AS total_count, count(*) AS pages, list(page) AS held FROM newest GROUP BY ALL
)
SELECT f.fetch_id, f.resource, p.total_count, coalesce(p.pages, 0) AS pages, coalesce(c.records, 0) AS records,
       coalesce(c.distinct_ids, 0) AS distinct_ids,
       CASE WHEN p.pages IS NULL THEN '1'
            ELSE coalesce(array_to_string(list_filter(range(1, greatest(1, CAST(ceil(p.total_count / 100.0) AS BIGINT)) + 1),
                                                      lambda n: NOT list_contains(p.held, n)), ','), '') END AS missing_pages
FROM (SELECT DISTINCT fetch_id, resource FROM crm_pages) f
LEFT JOIN pages p USING (fetch_id, resource)
LEFT JOIN counted c USING (fetch_id, resource)
