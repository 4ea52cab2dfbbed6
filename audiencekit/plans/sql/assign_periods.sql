-- valid lines of 2025 tagged with the calendar month that contains them
SELECT customer_id, receipt_id, product_id, ts, amount,
       CAST(date_trunc('month', ts) AS DATE) AS period_start,
       CAST(date_trunc('month', ts) + INTERVAL 1 MONTH AS DATE) AS period_end
FROM receipt_lines
WHERE customer_id > 0 AND store_id > 0 AND operation_type = 1
  AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01'
