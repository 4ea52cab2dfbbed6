-- buyers and core buyers of every brand in every category
WITH spent AS (
  SELECT l.customer_id, p.category_l2, p.brand, SUM(l.amount) AS spend
  FROM receipt_lines l
  JOIN stores s ON s.store_id = l.store_id
  JOIN products p ON p.product_id = l.product_id
  WHERE l.customer_id > 0 AND l.store_id > 0 AND l.operation_type = 1
    AND l.ts >= TIMESTAMP '2025-09-01' AND l.ts < TIMESTAMP '2025-12-01'
    AND l.customer_id IN (SELECT customer_id FROM eligible_customers)
    AND p.category_l2 IS NOT NULL
  GROUP BY ALL
), category AS (
  SELECT customer_id, category_l2 FROM spent GROUP BY ALL HAVING SUM(spend) >= 0
), buyers AS (
  SELECT category_l2, brand, CAST(spend AS DOUBLE) AS spend
  FROM spent JOIN category USING (customer_id, category_l2)
  WHERE brand IS NOT NULL AND spend > 0
), limits AS (
  SELECT category_l2, brand, quantile_cont(spend, 0.3) AS threshold FROM buyers GROUP BY ALL
)
SELECT category_l2, brand,
       (SELECT COUNT(*) FROM category c WHERE c.category_l2 = b.category_l2) AS category_buyers,
       COUNT(*) AS buyers, COUNT(*) FILTER (WHERE spend >= threshold) AS core_buyers, ANY_VALUE(threshold) AS threshold
FROM buyers b JOIN limits USING (category_l2, brand)
GROUP BY category_l2, brand
