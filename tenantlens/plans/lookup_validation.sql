-- Lookup keys that occur more than once.
SELECT 'endpoints' AS "table", url AS lookup_key, count(*) AS occurrences FROM endpoints GROUP BY url HAVING count(*) > 1
UNION ALL
SELECT 'crm_id_map', CAST(customer_id AS VARCHAR), count(*) FROM crm_id_map GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'color_labels', CAST(id AS VARCHAR) || ':' || n.language, count(*)
FROM (SELECT id, unnest(names) AS n FROM color_labels)
GROUP BY id, n.language HAVING count(*) > 1
