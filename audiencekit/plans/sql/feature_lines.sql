-- audience lines of the long window for products under the level-0 ancestors of campaign A's categories
SELECT l.customer_id, l.receipt_id, CAST(l.ts AS DATE) AS day, l.product_id, l.amount,
       p.category_l0, p.category_l1, p.category_l2, p.price_tier
FROM receipt_lines l
JOIN products p ON p.product_id = l.product_id
WHERE l.customer_id > 0 AND l.store_id > 0 AND l.operation_type = 1
  AND l.ts >= TIMESTAMP '2025-09-01' AND l.ts < TIMESTAMP '2025-12-01'
  AND l.customer_id IN (SELECT customer_id FROM audience)
  AND p.category_l0 IN (SELECT category_l0 FROM products
                        WHERE category_l2 IN ('Shampoo', 'Hair treatment', 'Conditioner'))
