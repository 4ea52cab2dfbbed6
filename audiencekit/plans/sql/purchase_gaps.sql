-- days since each audience customer's previous active day in the long window
WITH days AS (
  SELECT DISTINCT customer_id, CAST(ts AS DATE) AS day
  FROM receipt_lines
  WHERE customer_id > 0 AND store_id > 0 AND operation_type = 1
    AND ts >= TIMESTAMP '2025-09-01' AND ts < TIMESTAMP '2025-12-01'
    AND customer_id IN (SELECT customer_id FROM audience)
)
SELECT customer_id, day, CAST(day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS BIGINT) AS days_btw
FROM days
