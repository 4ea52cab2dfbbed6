-- campaign A's category buyers: category and brand spend, lines and receipts
WITH seed AS (
  SELECT l.customer_id, l.receipt_id, l.amount, p.brand, p.sub_brand
  FROM receipt_lines l
  JOIN stores s ON s.store_id = l.store_id
  JOIN products p ON p.product_id = l.product_id
  WHERE l.customer_id > 0 AND l.store_id > 0 AND l.operation_type = 1
    AND l.ts >= TIMESTAMP '2025-09-01' AND l.ts < TIMESTAMP '2025-12-01'
    AND l.customer_id IN (SELECT customer_id FROM eligible_customers)
    AND p.category_l2 IN ('Shampoo', 'Hair treatment', 'Conditioner')
), raw AS (
  SELECT customer_id,
         CAST(SUM(amount) AS DOUBLE) AS rto_cat,
         COUNT(*) AS prd_cnt_cat,
         COUNT(DISTINCT receipt_id) AS trn_cnt_cat,
         CAST(SUM(CASE WHEN brand IN ('Lumera', 'Лумера') THEN amount ELSE 0 END) AS DOUBLE) AS rto_brand,
         COUNT(*) FILTER (WHERE brand IN ('Lumera', 'Лумера')) AS prd_cnt_brand,
         COUNT(DISTINCT CASE WHEN brand IN ('Lumera', 'Лумера') THEN receipt_id END) AS trn_cnt_brand,
         CAST(SUM(CASE WHEN brand IN ('Lumera', 'Лумера') AND sub_brand = 'Lumera Repair' THEN amount ELSE 0 END) AS DOUBLE) AS rto_dist,
         COUNT(*) FILTER (WHERE brand IN ('Lumera', 'Лумера') AND sub_brand = 'Lumera Repair') AS prd_cnt_dist,
         COUNT(DISTINCT CASE WHEN brand IN ('Lumera', 'Лумера') AND sub_brand = 'Lumera Repair' THEN receipt_id END) AS trn_cnt_dist
  FROM seed GROUP BY customer_id
), aff AS (
  SELECT * FROM raw
  WHERE rto_cat >= 0 AND prd_cnt_cat >= 0 AND trn_cnt_cat >= 0
    AND rto_brand >= 0 AND prd_cnt_brand >= 0 AND trn_cnt_brand >= 0
)
SELECT customer_id, rto_cat, prd_cnt_cat, trn_cnt_cat, rto_brand, prd_cnt_brand, trn_cnt_brand FROM aff
