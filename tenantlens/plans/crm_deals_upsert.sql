-- Deal table after merging all records: newest version per id, conflicting ids left out.
WITH d AS (
    SELECT DISTINCT *, CAST(updatedAt AS TIMESTAMPTZ) AS v FROM crm_deals
), top AS (
    SELECT * FROM d QUALIFY v IS NOT DISTINCT FROM max(v) OVER (PARTITION BY id)
)
SELECT id, name, updatedAt, amount, customer, phase FROM top
WHERE id IN (SELECT id FROM top GROUP BY id HAVING count(*) = 1)
