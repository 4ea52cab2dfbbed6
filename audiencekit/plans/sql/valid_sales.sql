-- valid sale lines of the label window [2025-09-01, 2025-12-01) with their day
SELECT customer_id, receipt_id, store_id, ts, operation_type, product_id, amount, CAST(ts AS DATE) AS day
FROM receipt_lines
WHERE customer_id > 0 AND store_id > 0 AND operation_type = 1
  AND ts >= TIMESTAMP '2025-09-01 00:00:00' AND ts < TIMESTAMP '2025-12-01 00:00:00'
