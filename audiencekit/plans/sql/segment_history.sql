-- each customer's periods in one cluster per store format
WITH days AS (
  SELECT c.customer_id, a.store_format, a.assigned_on, MAX(a.cluster) AS cluster
  FROM segment_assignments a JOIN customers c ON c.external_id = a.external_id
  WHERE a.cluster IS NOT NULL AND a.assigned_on IS NOT NULL
  GROUP BY ALL
), changes AS (
  SELECT * FROM days
  QUALIFY LAG(cluster) OVER (PARTITION BY customer_id, store_format ORDER BY assigned_on) IS DISTINCT FROM cluster
)
SELECT customer_id, store_format, cluster, assigned_on AS valid_from,
       LEAD(assigned_on) OVER (PARTITION BY customer_id, store_format ORDER BY assigned_on) AS valid_to
FROM changes
