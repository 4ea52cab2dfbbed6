-- receipt lines of audience customers, each line once
SELECT customer_id, receipt_id, store_id, ts, operation_type, product_id, amount
FROM receipt_lines
WHERE customer_id IN (SELECT customer_id FROM audience)
