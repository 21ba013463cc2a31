-- Ten most requested URLs per month, ties broken by URL.
WITH c AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, url, count(DISTINCT id) AS requests
    FROM company_logs GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY requests DESC, url) AS rank FROM c
)
SELECT month, CAST(rank AS INTEGER) AS rank, url, requests FROM r WHERE rank <= 10
