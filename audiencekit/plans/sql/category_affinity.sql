-- category mode: overall and hair-dye spend, lines and receipts per eligible customer
WITH seed AS (
  SELECT l.customer_id, l.receipt_id, l.amount, p.category_l2
  FROM receipt_lines l
  JOIN stores s ON s.store_id = l.store_id
  JOIN products p ON p.product_id = l.product_id
  WHERE l.customer_id > 0 AND l.store_id > 0 AND l.operation_type = 1
    AND l.ts >= TIMESTAMP '2025-09-01' AND l.ts < TIMESTAMP '2025-12-01'
    AND l.customer_id IN (SELECT customer_id FROM eligible_customers)
    AND s.store_format IN ('МД', 'МК', 'БФ')
), raw AS (
  SELECT customer_id,
         CAST(SUM(amount) AS DOUBLE) AS rto, COUNT(*) AS prd_cnt, COUNT(DISTINCT receipt_id) AS trn_cnt,
         CAST(SUM(CASE WHEN category_l2 IN ('Hair dye') THEN amount ELSE 0 END) AS DOUBLE) AS rto_cat,
         COUNT(*) FILTER (WHERE category_l2 IN ('Hair dye')) AS prd_cnt_cat,
         COUNT(DISTINCT CASE WHEN category_l2 IN ('Hair dye') THEN receipt_id END) AS trn_cnt_cat
  FROM seed GROUP BY customer_id
), aff AS (
  SELECT * FROM raw
  WHERE rto >= 0 AND prd_cnt >= 0 AND trn_cnt >= 0 AND rto_cat >= 0 AND prd_cnt_cat >= 0 AND trn_cnt_cat >= 0
)
SELECT * FROM aff
