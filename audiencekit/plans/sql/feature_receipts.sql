-- audience receipt headers of the long window in formats МД, МК, БФ, repeats once
SELECT DISTINCT r.customer_id, r.receipt_id, r.amount, CAST(r.ts AS DATE) AS day, s.store_format
FROM receipts r
JOIN stores s ON s.store_id = r.store_id
WHERE r.customer_id > 0 AND r.store_id > 0 AND r.operation_type = 1
  AND r.ts >= TIMESTAMP '2025-09-01' AND r.ts < TIMESTAMP '2025-12-01'
  AND r.customer_id IN (SELECT customer_id FROM audience)
  AND s.store_format IN ('МД', 'МК', 'БФ')
