-- eligible customers' valid label-window lines in the categories of campaigns A and B
SELECT l.customer_id, l.receipt_id, l.product_id, l.amount, CAST(l.ts AS DATE) AS day, s.store_format,
       p.category_l0, p.category_l1, p.category_l2, p.manufacturer, p.brand, p.sub_brand, p.price_tier
FROM receipt_lines l
JOIN stores s ON s.store_id = l.store_id
JOIN products p ON p.product_id = l.product_id
WHERE l.customer_id > 0 AND l.store_id > 0 AND l.operation_type = 1
  AND l.ts >= TIMESTAMP '2025-09-01' AND l.ts < TIMESTAMP '2025-12-01'
  AND l.customer_id IN (SELECT customer_id FROM eligible_customers)
  AND p.category_l2 IN ('Shampoo', 'Hair treatment', 'Conditioner', 'Hair dye')
